"""ratewise: review-rating analytics on Spark.

Cleans labelled review text and derives features, balances and splits the
rows reproducibly, validates data quality, measures distribution drift,
trains and evaluates rating classifiers with Spark ML, scores request
payloads in batch or as a stream, and summarises service logs over
event-time windows.  Every step is a DataFrame operator, so the work stays
distributed from the raw table to the final report.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
