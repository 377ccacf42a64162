"""Validation and ingestion of campaign, listing and passenger data."""
