"""WARC support: the record format, a Spark data source, and page archiving with payload deduplication."""
