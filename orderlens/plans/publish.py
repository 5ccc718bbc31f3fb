"""Publishing a set of tables together.

A job writes every table of a run into a new folder ``runs/<run id>``.
Only when all of them are written does it add a commit marker, a one-row
table under ``commits/<run id>`` written by Spark like any other output.
Readers take the latest committed run, so they see either all tables of a
run or all tables of the previous one, and a failed or interrupted run is
simply never committed.  Run folders are never rewritten, which also makes
a retried task or a rerun harmless.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "run_id string, committed_at timestamp_ntz, source string"


def new_run_id(now: dt.datetime | None = None) -> str:
    """A run id that sorts by start time."""
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Publication:
    """The runs and commit markers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def run_path(self, run_id: str, table: str | None = None) -> str:
        path = f"{self.root}/runs/{run_id}"
        return f"{path}/{table}" if table else path

    def commit(self, run_id: str, source: str | None = None) -> None:
        """Publish a run whose tables are all written; ``source`` says what they were made from (see :func:`fingerprint`)."""
        marker = self.spark.createDataFrame([(run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), source)], _COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("overwrite").json(f"{self.root}/commits/{run_id}")

    def _latest(self) -> Row | None:
        try:
            commits = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/commits/*")
        except AnalysisException:
            return None
        return commits.agg(F.max(F.struct("run_id", "source")).alias("latest")).first()["latest"]

    def current_run(self) -> str | None:
        """The latest committed run id, or None before the first commit."""
        latest = self._latest()
        return latest["run_id"] if latest else None

    def current_source(self) -> str | None:
        """What the latest committed run was made from, if it was recorded."""
        latest = self._latest()
        return latest["source"] if latest else None

    def read(self, table: str, run_id: str | None = None) -> DataFrame:
        run_id = run_id or self.current_run()
        if run_id is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.spark.read.parquet(self.run_path(run_id, table))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Changes when a file under the paths is added, removed or written again.  Lists the files without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    seen = files.select(F.xxhash64("path", "length", "modificationTime").alias("file")).agg(F.count(F.lit(1)), F.bit_xor("file")).first()
    return f"{seen[0]} files {seen[1]}"


def row_counts(spark: SparkSession, paths: dict[str, str], name_column: str = "table_name") -> DataFrame:
    """One row per name with the row count of the Parquet table at its path."""
    frames = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_column), "row_count") for name, path in paths.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def run_concurrently(tasks: dict[str, Callable[[], None]], max_workers: int = 4) -> None:
    """Run independent Spark actions (usually table writes) as concurrent jobs.

    Spark schedules jobs submitted from several threads side by side, so
    many small outputs keep the cluster busy instead of queueing.  Every
    task is waited for; the first failure is raised afterwards, so a caller
    that commits only after this returns never publishes a partial run.
    """
    if max_workers <= 1 or len(tasks) <= 1:
        for task in tasks.values():
            task()
        return
    errors: list[BaseException] = []
    with ThreadPoolExecutor(max_workers=max_workers, thread_name_prefix="orderlens-write") as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        for name, future in futures.items():
            error = future.exception()
            if error is not None:
                errors.append(error)
    if errors:
        raise errors[0]
