"""Data-quality and usage reports on the dimension and its upstream sources."""
