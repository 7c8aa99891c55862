"""Label each newly landed staging file exactly once, one labelled output per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.columns import nan_to_null
from riskloom.operators.labels import attach_labels, join_labels, latest_labels
from riskloom.schemas import INPUT_COLUMNS, STAGED_SCHEMA
from riskloom.session import materialize
from riskloom.sources.files import batch_folders, finished, write_once

LABELLED_COLUMNS = ["topic", "partition", "offset", *INPUT_COLUMNS, "Class"]
FILES_AT_ONCE = 1000


def label_staged(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Staged rows with a non-null late label; (Time, Amount) match null-safely."""
    lab = attach_labels(staged.drop("Class") if "Class" in staged.columns else staged, history,
                        check_pass_through=False)
    return lab.where(F.col("Class").isNotNull())


def write_labelled_batch(labelled: DataFrame, out: str) -> dict:
    """Write a labelled batch and report records and class counts; nothing is written without a label."""
    counts = labelled.agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("Class") == 0).alias("class_0"),
                          F.count_if(F.col("Class") == 1).alias("class_1")).first().asDict()
    if counts["records"] == 0:
        return {**counts, "success": False, "path": None}
    return {**counts, "success": True, "path": write_once(labelled, out)}


def written_labels(history: DataFrame) -> DataFrame:
    """The latest label of every (Time, Amount), written once in the order of time.

    Each file holds a stretch of time, so that a lookup for a few minutes reads little of the table.
    """
    ordered = latest_labels(history).repartitionByRange("Time", "Amount").sortWithinPartitions("Time", "Amount")
    return materialize(ordered, "label-table")


def labels_for(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """The part of the label table between the first and the last time of a small batch, and labels without a time."""
    time = nan_to_null("Time")
    first, last = rows.agg(F.min(time), F.max(time)).first()
    within = F.lit(False) if first is None else F.col("Time").between(first, last)
    return labels.where(F.col("Time").isNull() | within)


def start_label_watch(spark: SparkSession, staging_dir: str, history: DataFrame, out_dir: str, checkpoint: str,
                      available_now: bool = True, files_at_once: int = FILES_AT_ONCE) -> StreamingQuery:
    """Each new staging file becomes one labelled output folder (``source_file=...``) and one report row.

    Files that wait together are labelled by one micro-batch.  Outputs are keyed by batch id, so a re-run batch
    finds its output and writes nothing twice.  The history is aggregated to a label table once, at the start;
    a restart takes up labels that came later.
    """
    labels = written_labels(history)
    stream = (spark.readStream.schema(STAGED_SCHEMA).option("pathGlobFilter", "*.parquet")
              .option("maxFilesPerTrigger", str(files_at_once)).parquet(staging_dir)
              .withColumn("source_file", F.col("_metadata.file_name")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{out_dir}/batch={batch_id:08d}"
        report = f"{out_dir}/_reports/batch={batch_id:08d}"
        if finished(batch.sparkSession, report):
            return
        looked_up = join_labels(batch.select(*LABELLED_COLUMNS[:-1], "source_file"), labels_for(batch, labels))
        # All rows of a staging file meet in one task, which writes the file's output.
        looked_up = looked_up.repartition("source_file").persist()
        counts = looked_up.groupBy("source_file").agg(
            F.count("Class").alias("records"), F.count_if(F.col("Class") == 0).alias("class_0"),
            F.count_if(F.col("Class") == 1).alias("class_1"))
        labelled = looked_up.where(F.col("Class").isNotNull()).select(*LABELLED_COLUMNS, "source_file")
        if not labelled.isEmpty():
            write_once(labelled, target, partition_by=["source_file"])
        write_once(counts.select(F.lit(batch_id).cast("long").alias("batch_id"), "source_file", "records", "class_0", "class_1",
                                 (F.col("records") > 0).alias("matched")).coalesce(1), report)
        looked_up.unpersist()

    w = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()


def read_labelled(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = LABELLED_COLUMNS + ["source_file"]
    folders = batch_folders(spark, out_dir)
    if not folders:
        return spark.createDataFrame([], STAGED_SCHEMA).select(*LABELLED_COLUMNS[:-1]).withColumn(
            "Class", F.lit(None).cast("int")).withColumn("source_file", F.lit(None).cast("string"))
    return spark.read.option("basePath", out_dir).parquet(*folders).select(*cols)
