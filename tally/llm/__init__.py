"""Operators and reports for preparing text corpora: dedup, scoring, mixing, sharding, search, encoding."""
