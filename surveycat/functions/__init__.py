"""Column -> Column helpers used by the catalog operators."""
