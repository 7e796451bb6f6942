"""Reading the feed and star tables, parsing CSV feeds, and writing exports."""
