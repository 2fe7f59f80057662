"""Complete jobs leave their side outputs beside the result they return."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F
from tidepool.plans import jobs
from tidepool.session import checkpoint_root


def newest(spark, job: str) -> str:
    runs = glob.glob(f"{checkpoint_root(spark)}/tidepool/{job}/*")
    return max(runs, key=os.path.getmtime)


def test_agents_forward_a_copy(spark, data_dir):
    base = f"{data_dir}/odd"
    emitted = jobs.run_agents(spark, base)
    run = newest(spark, "agent_map_forward")
    forwarded = spark.read.parquet(f"{run}/forwarded")
    assert forwarded.count() == emitted.count()
    joined = emitted.alias("e").join(forwarded.alias("f"), ["topic", "partition", "offset"])
    assert joined.where(F.col("e.value") != F.concat(F.col("f.value"), F.lit("YOLO"))).count() == 0
