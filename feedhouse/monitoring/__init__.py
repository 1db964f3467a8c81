"""Loader monitoring based on the load log: reports, outages, durations and volumes."""
