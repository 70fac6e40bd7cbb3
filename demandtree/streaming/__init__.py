"""Continuous and incremental jobs: streamed validation, running region-month
counts and merging deliveries into the hierarchy table."""
