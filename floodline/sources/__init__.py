"""Table readers and writers, and WKB import and export."""
