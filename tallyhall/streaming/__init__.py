"""Streaming jobs that incrementally update tables from the hourly extracts.

Records can arrive months late and must not be dropped, so these jobs do not use watermarks.
The final tables are independent of micro-batch boundaries, batch order and restarts.
"""
