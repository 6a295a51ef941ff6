"""Shared domain logic for districts, locations, location-days and the latest feed messages."""
