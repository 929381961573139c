"""Operators for cleaning, scoring and encoding large text collections."""
