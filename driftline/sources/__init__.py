"""Data sources and sinks: CSV, JSON Lines, tables and document collections."""
