"""Structured Streaming jobs that incrementally update versioned tables.

No stream sets a watermark, because orders arrive days late and must still be counted. Results are
independent of arrival order, micro-batch boundaries and restarts.
"""
