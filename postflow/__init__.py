"""postflow: Spark jobs for a feed of social media posts.

Raw JSON feed lines are validated and flattened, filtered by tracked terms
and language, passed through a message topic, upserted into a keyed post
table and reported on with DataFrame and SQL queries.  Every job is a plain
Spark plan: parsing runs through Spark's variant functions, upserts are
aggregations over versioned rows, streams are Structured Streaming queries.
"""

__version__ = "0.1.0"
