"""Hourly prediction counts kept up to date as the prediction log grows.

The aggregation state holds one row per (hour, class), bounded by the log's time span, so no
watermark is needed and late rows still count.  Each micro-batch writes the full current
table under its batch id; the newest complete batch is the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.columns import utc_hour
from riskloom.schemas import SCORE_LOG_SCHEMA
from riskloom.sources.files import batch_folders, write_once


def log_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None):
    r = spark.readStream.schema(SCORE_LOG_SCHEMA)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def start_hourly_counts(log: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    counts = log.groupBy(utc_hour("prediction_time").alias("hour"), "prediction").agg(
        F.count(F.lit(1)).alias("count"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{out_dir}/batch={batch_id:08d}")

    w = counts.writeStream.outputMode("complete").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table written by the newest batch."""
    fs_dirs = batch_folders(spark, out_dir)
    if not fs_dirs:
        return spark.createDataFrame([], "hour timestamp, prediction int, count bigint")
    return spark.read.parquet(fs_dirs[-1]).select("hour", "prediction", F.col("count").cast("long"))
