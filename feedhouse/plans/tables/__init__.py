"""Jobs that create, convert and sort tables and assign sequence IDs."""
