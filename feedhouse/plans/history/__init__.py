"""Jobs that query and repair the history in tracked tables."""
