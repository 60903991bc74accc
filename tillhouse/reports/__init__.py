"""Aggregations over staging, core and star schema tables. They accept DataFrames, so they work with any source."""
