"""Ingestion of staged files into raw tables, driven by the control tables and recorded in the load log."""
