"""Common queries against the raw layer."""
