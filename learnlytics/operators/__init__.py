"""Reusable DataFrame operators: cleaning, least-row picks, joins, ranks,
two-stage counts, interval unions, history merges and range lookups."""
