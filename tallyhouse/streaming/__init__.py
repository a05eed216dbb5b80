"""Structured Streaming jobs that incrementally update stored tables.

These jobs use no watermarks, because election corrections and saved fetches must be processed no matter how late
they arrive. Results are independent of batching, arrival order and restarts.
"""
