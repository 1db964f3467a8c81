"""Jobs that audit staged files and raw tables."""
