"""Relational operators of the feature engine (joins, aggregates, series analytics)."""
