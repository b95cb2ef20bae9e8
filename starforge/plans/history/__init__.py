"""Snapshot change data capture, SCD Type 2 dimension history and point-in-time sales reports."""
