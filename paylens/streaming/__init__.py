"""Structured Streaming jobs: incremental cleaning, funnel counts, run metrics and audits."""
