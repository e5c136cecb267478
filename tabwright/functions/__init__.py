"""Expression builders and conversions shared by all jobs."""
