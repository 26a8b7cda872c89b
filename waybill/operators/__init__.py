"""Reusable DataFrame transformations. None of them reads an input directory or writes to a data store."""
