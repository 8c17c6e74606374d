"""Jobs that ingest landed files into tables."""
