"""Relational building blocks on DataFrames: dedup, joins, aggregates, ranking, sampling."""
