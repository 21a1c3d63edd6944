"""Batch jobs that write data: ingestion, exports, publishing, archiving and the analytics build.

Every job can be restarted after a failure. Completed steps are kept and the rest are rerun.
"""
