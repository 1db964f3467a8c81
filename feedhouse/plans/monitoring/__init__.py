"""Jobs that report on the load log."""
