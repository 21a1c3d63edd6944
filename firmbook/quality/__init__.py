"""Data quality checks for a drop: staging data loss, constraint violations and column profiling."""
