"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cellarbook.config import checkpoint_root

#: Frees a query's shuffle files when it ends, not when the driver next collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(frame: DataFrame) -> DataFrame:
    """The same rows, computed once, written to the shared checkpoint folder and read from there."""
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/table-{uuid.uuid4()}"
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)
