"""Reusable DataFrame transformations, parameterised by column name and independent of any particular table."""
