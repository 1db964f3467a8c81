"""Jobs that load feeds into the raw layer."""
