"""Materialized tables that are updated incrementally instead of being rebuilt."""
