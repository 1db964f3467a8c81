"""Jobs that build the dimensions, facts and reports."""
