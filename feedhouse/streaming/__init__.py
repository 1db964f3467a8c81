"""Structured Streaming versions of the loads and models.

Every function here starts and returns a streaming query. With `every=None` the query processes the
available data and stops; otherwise it triggers at that interval. Either way it resumes from its
checkpoint in the warehouse, and a batch replayed after a failure takes effect exactly once.
"""
