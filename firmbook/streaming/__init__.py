"""Structured Streaming jobs that incrementally update tables as files, rows and requests arrive.

Their results do not depend on arrival order, batch boundaries or restarts.
"""
