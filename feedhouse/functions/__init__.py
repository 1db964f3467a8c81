"""Row-level expressions for record parsing, declared types, date/time arithmetic and exact sums."""
