"""Preparation of training text: language, secrets, licences, duplicates, mixing and packing."""
