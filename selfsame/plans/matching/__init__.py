"""Matching stages, customer identity resolution and match group sizes."""
