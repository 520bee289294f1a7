"""Incremental jobs that keep a target table current as new rows land."""
