"""Operators for preparing training text: language, duplicates, quality, mixing and packing."""
