"""Article sources and sinks: the feed, topics, buckets, the landing zone and tables."""
