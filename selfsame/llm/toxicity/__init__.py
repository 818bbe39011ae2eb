"""Detect insults and threats with a weighted finite-state grammar."""
