"""Joins, dictionaries, numbering, topic checks, reports and feeds over DataFrames."""
