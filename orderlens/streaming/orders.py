"""Raw orders read as a stream of appended files.

Raw order files landing in a folder are cleansed with the same rules as the
silver order table.  Progress lives in a checkpoint folder, so a stopped
query resumes after its last committed batch: no file is lost or read
twice.  No watermark is set, because late rows must never be dropped;
the running counts keep one state row per city and day, which grows with
the calendar, not with the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleanse import silver_orders
from orderlens.plans.publish import Publication
from orderlens.schemas import raw_schema

RAW_ORDER_FILES = "raw_orders*.parquet"
"""Pattern of raw order tables in a landing folder, each a file or a folder of part files."""


def raw_order_stream(spark: SparkSession, landing: str, pattern: str = RAW_ORDER_FILES, max_files: int = 64) -> DataFrame:
    return (
        spark.readStream.schema(raw_schema("raw_orders"))
        .option("maxFilesPerTrigger", max_files)
        .parquet(f"{landing.rstrip('/')}/{pattern}")
    )


def incremental_order_ingest(
    spark: SparkSession, landing: str, target: str, checkpoint: str, pattern: str = RAW_ORDER_FILES, once: bool = True
):
    """Append cleansed rows of newly landed raw order files to the silver order table at ``target``.

    ``ingestion_time`` is the start time of the micro-batch that wrote a
    row.  The Parquet sink commits each batch's files in its own log, so
    readers of ``target`` never see a half-written batch.  With ``once``
    the query processes what has landed and stops; otherwise it keeps
    running and the handle is returned.
    """
    stream = silver_orders(raw_order_stream(spark, landing, pattern))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if once:
        query = writer.trigger(availableNow=True).start(target)
        query.awaitTermination()
        return query
    return writer.start(target)


def city_daily_counts(orders: DataFrame) -> DataFrame:
    """Orders and cancellations per shipping city and order day (NULLs form their own groups)."""
    return orders.groupBy("shippingcity", F.to_date(F.col("orderdate")).alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("orderstatus") == "CANCELLED").alias("cancelled_orders"),
    )


def streaming_city_daily_orders(
    spark: SparkSession, landing: str, target: str, checkpoint: str, pattern: str = RAW_ORDER_FILES, once: bool = True
):
    """Keep per-city, per-day order counts up to date as raw order files land.

    Each micro-batch publishes the complete current result as a new run of
    a :class:`Publication` at ``target``; the batch id names the run, so a
    batch replayed after a failure rewrites the same run.
    """
    counts = city_daily_counts(silver_orders(raw_order_stream(spark, landing, pattern)))
    pub = Publication(spark, target)

    def publish(batch: DataFrame, batch_id: int) -> None:
        run_id = f"batch-{batch_id:019d}"
        batch.write.mode("overwrite").parquet(pub.run_path(run_id, "city_daily_orders"))
        pub.commit(run_id)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def current_city_daily_orders(spark: SparkSession, target: str) -> DataFrame:
    """The latest published per-city, per-day counts."""
    return Publication(spark, target).read("city_daily_orders")
