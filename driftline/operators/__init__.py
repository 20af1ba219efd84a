"""Operators on DataFrames and stored tables, independent of input locations."""
