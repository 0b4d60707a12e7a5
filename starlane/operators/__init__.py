"""Reusable ``DataFrame -> DataFrame`` operators of the star-schema builder."""
