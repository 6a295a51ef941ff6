"""Spatial analyses based on location coordinates."""
