"""Iterative graph algorithms built from joins and aggregations. State is materialized between iterations."""
