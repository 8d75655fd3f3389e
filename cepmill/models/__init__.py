"""Models for prioritizing rate-limited lookups and manual reviews, and for delivery zoning."""
