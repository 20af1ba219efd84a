"""Structured Streaming jobs. Each `start_*` function takes any streaming DataFrame and returns the running query.

No job drops late rows unless configured to, and all resume from their checkpoint without
losing or duplicating rows.
"""
