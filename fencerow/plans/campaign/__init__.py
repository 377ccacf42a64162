"""Predicting which customers respond to a marketing offer."""
