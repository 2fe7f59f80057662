"""Console and log sinks for inspecting streams and small results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def console_query(df: DataFrame, output_mode: str = "append", rows: int = 20,
                  available_now: bool = False):
    """Print each micro-batch of a stream (driver log); for development."""
    w = (df.writeStream.format("console").outputMode(output_mode)
         .option("numRows", rows).option("truncate", "false"))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def memory_query(df: DataFrame, name: str, output_mode: str = "append"):
    """Collect a stream into an in-memory table named ``name``; for tests."""
    return (df.writeStream.format("memory").queryName(name)
            .outputMode(output_mode).trigger(availableNow=True).start())
