"""Incremental jobs: streams of events, articles and readings kept in result tables."""
