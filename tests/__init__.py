"""Tests for cepmill."""
