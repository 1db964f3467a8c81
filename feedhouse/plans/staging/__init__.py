"""Jobs that read staged files and copy them to staging tables."""
