"""stellate: a Spark-native dimensional analytics library for incident records.

It turns a raw accident feed into a star schema with repeatable first-seen
surrogate keys, answers cube-style questions over the star (slices, drill-downs,
subtotals, pinned and calculated measures), produces the named reports and
flat exports, parses raw CSV feeds with a quarantine, and keeps current tables
and running aggregates from a report stream.

Every job is expressed with Spark's DataFrame API so that Catalyst can prune
columns, push filters into the Parquet scan and plan the joins; nothing is
pulled through the driver.
"""

__version__ = "0.1.0"
