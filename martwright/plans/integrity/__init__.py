"""Uniqueness and referential integrity checks for the input tables, which enforce neither."""
