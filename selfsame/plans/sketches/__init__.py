"""Sketch-based approximations for queries that do not justify a full shuffle."""
