"""Geocoding, coordinate quality, and spatial search over the dimension."""
