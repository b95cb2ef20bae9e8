"""Incremental file ingestion with Structured Streaming.

Each job processes the files added to its inbox since its last run, then returns. No watermark is used:
state lives in the target table, so late data updates its day no matter how late it arrives.
"""
