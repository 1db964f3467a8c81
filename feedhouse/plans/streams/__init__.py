"""Jobs that replay a snapshot through the streaming queries."""
