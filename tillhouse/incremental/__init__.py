"""Incremental updates to stored models from a feed of new sale lines and corrections, without a full rebuild."""
