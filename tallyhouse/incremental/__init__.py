"""Incremental loads that apply batches of new and late-arriving rows to stored tables without a full rebuild."""
