"""Approximate queries that use small, mergeable sketches to avoid shuffling raw rows."""
