"""Bounds on the texts that a Python worker holds at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MOST_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of at most 4 MB, unless the session asks for smaller ones."""
    set_to = int(spark.conf.get(SETTING).rstrip("b") or 0)
    if not 0 < set_to <= MOST_BYTES:
        spark.conf.set(SETTING, str(MOST_BYTES))
