"""Catalog operators: DataFrame -> DataFrame functions that compose with ``transform``."""
