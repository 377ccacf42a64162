"""Survival prediction for ship passengers."""
