"""Reading the log tables, decoding their records, and publishing topics."""
