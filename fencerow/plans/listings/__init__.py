"""Nightly price prediction for rental listings."""
