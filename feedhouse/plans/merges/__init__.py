"""Jobs that compare and merge a source batch with a target table."""
