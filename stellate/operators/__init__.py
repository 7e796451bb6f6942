"""Table operators: keys, deduplication, star construction and joins,
quantiles and the cube query API."""
