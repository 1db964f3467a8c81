"""Output storage: Parquet tables published by full-table swap, organized by layer and environment."""
