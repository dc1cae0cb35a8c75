"""Reusable DataFrame transformations, independent of input paths and warehouse storage."""
