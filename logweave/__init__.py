"""logweave: application-log analytics on Spark.

Turns raw application log lines (from files or a Kafka topic) into typed log
events and page requests, summarises them in event-time windows, loads them
into partitioned tables, JDBC databases and a time-series point store, and
answers the dashboard queries built on top of those stores.

Every transformation is a ``DataFrame -> DataFrame`` function made of built-in
Spark expressions, so the same code serves batch tables and streams.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
