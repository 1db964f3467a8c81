"""Metadata-driven CSV ingestion and warehouse modelling on Apache Spark."""
