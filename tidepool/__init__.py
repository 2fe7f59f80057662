"""tidepool: stream analytics on Spark.

A library of DataFrame -> DataFrame operators for event logs and the tables
they produce: decoding topic messages, running counts by key, windowed
roll-ups, GeoJSON feed flattening, price-bar indicators and backtests, and
monitor telemetry.  Every operator works on batch DataFrames; the ones that
make sense on streams also work on streaming DataFrames.

Layout:
    functions/  Column -> Column helpers (text, JSON, time, labels)
    sources/    readers for topic logs, landed feed responses, prices, JDBC
    sinks/      writers: keyed upsert tables, topics, JDBC snapshots, HTTP
    operators/  the data work, one module per domain
    streaming/  Structured Streaming jobs with checkpoints and state
    plans/      jobs that read a folder of tables and run the operators
"""

__all__ = ["session", "tables"]
