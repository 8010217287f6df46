"""Structured Streaming jobs that incrementally process new files in the attendance table.

Records can arrive weeks late and dates are sometimes mistyped by years, so no job uses a watermark,
which would silently drop such rows. Results are independent of arrival order, batching and lateness.
"""
