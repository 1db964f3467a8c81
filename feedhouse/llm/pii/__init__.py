"""Replace PII with keyed surrogates using only Spark's built-in functions."""
