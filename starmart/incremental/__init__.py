"""Incremental updates to stored orders, dimensions, facts and summaries, without a full reload."""
