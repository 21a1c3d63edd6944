"""Storage for job output and intermediate results on any Hadoop-compatible file system."""
