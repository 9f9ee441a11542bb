"""Regulation history analytics on Spark: build a cleaned, classified history table from weekly
regulation exports and report on it."""
