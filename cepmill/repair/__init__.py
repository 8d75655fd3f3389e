"""Detect incorrect or missing codes and suggest corrections."""
