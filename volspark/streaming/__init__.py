"""Streaming queries that incrementally update bars, volatility and reports.

Each function takes a streaming DataFrame and a directory for output and checkpoints, and returns a
configured writer. Run it on a schedule with ``trigger(availableNow=True)`` or leave it running.
Each query produces the same rows as its batch job, regardless of micro-batch boundaries or restarts.
"""
