"""Data sources and sinks: tables, files, named sources and external providers."""
