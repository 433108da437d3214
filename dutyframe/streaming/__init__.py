"""Incremental jobs over arriving files: record upserts, running totals,
first citations and screened interventions.

State (seen record ids, aggregates) lives in Structured Streaming
checkpoints, and results are committed as numbered versions of a Parquet
table, so a restarted job neither loses nor double-counts input.
"""
