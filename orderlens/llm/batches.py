"""How many texts go to Python workers at once."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession

TEXTS = 1_000
"""Texts are longer than most rows, so fewer than Spark's usual 10,000 make a batch."""

_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches() -> None:
    """Lower the session's batch size to ``TEXTS`` rows, unless it is lower already."""
    conf = SparkSession.active().conf
    now = int(conf.get(_SETTING))
    if now <= 0 or now > TEXTS:
        conf.set(_SETTING, str(TEXTS))


def free_memory() -> None:
    """Give unused memory of Arrow back, since idle workers live on beside the next stage's."""
    pa.default_memory_pool().release_unused()
