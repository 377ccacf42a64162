"""Preparation, modelling and evaluation steps that work on any DataFrame."""
