"""Jobs that read the place change feed as a stream."""
