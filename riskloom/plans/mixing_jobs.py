"""Next training set: labelled history mixed with label-joined live predictions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.operators.features import add_time_features, amount_stats, apply_amount_features
from riskloom.operators.sampling import mix as mix_rows
from riskloom.operators.snapshots import SnapshotStore
from riskloom.plans.common import labelled_log, train_and_stream
from riskloom.schemas import FEATURE_COLUMNS, INPUT_COLUMNS
from riskloom.session import work_dir
from riskloom.sources.tables import write_report

REF_RATIO = 0.75


def _mixed(spark: SparkSession, root: str, ref_ratio: float = REF_RATIO) -> DataFrame:
    train, _ = train_and_stream(spark, root)
    ref = train.select("txn_id", *INPUT_COLUMNS, "Class")
    live = labelled_log(spark, root).where(F.col("Class").isNotNull()).select("pred_id", *INPUT_COLUMNS, "Class")
    return mix_rows(ref, live, ref_ratio)


def mix(spark: SparkSession, root: str) -> DataFrame:
    """All training-period rows plus a ratio-sized seeded sample of labelled live rows, shuffled."""
    return _mixed(spark, root).select("source", "row_id", F.col("Class").cast("int"), "position")


def prepare_training_data(spark: SparkSession, root: str) -> DataFrame:
    """Mix at a 75% reference share, shuffle, featurise, save as a snapshot version with statistics."""
    m = _mixed(spark, root)
    stats = amount_stats(m)
    feats = apply_amount_features(add_time_features(m, ("Time", "source", "row_id")), stats)
    table = feats.select("source", "row_id", "position", *FEATURE_COLUMNS, "Class").orderBy("position")
    base = work_dir(spark, "prepared")
    store = SnapshotStore(spark, f"{base}/snapshots")
    s = m.agg(F.count_if(F.col("source") == "reference").alias("ref_rows"),
              F.count_if(F.col("source") == "live").alias("live_rows"),
              F.count_if(F.col("Class") == 0).alias("class_0"), F.count_if(F.col("Class") == 1).alias("class_1"))
    s = s.select((F.col("ref_rows") + F.col("live_rows")).alias("total_records"), "ref_rows", "live_rows", "class_0",
                 "class_1", (F.col("ref_rows") / (F.col("ref_rows") + F.col("live_rows"))).alias("ref_ratio"),
                 (F.col("live_rows") / (F.col("ref_rows") + F.col("live_rows"))).alias("live_ratio"))
    row = s.first()
    version = store.save(table, metadata={"ref_ratio_target": REF_RATIO, "total_records": row["total_records"]})
    stats_df = s.withColumn("version", F.lit(version)).withColumn("created_at", F.lit(dt.datetime.now()))
    return write_report(stats_df, f"{base}/mix_stats").select(
        F.col("total_records").cast("long"), F.col("ref_rows").cast("long"), F.col("live_rows").cast("long"),
        F.col("class_0").cast("long"), F.col("class_1").cast("long"), "ref_ratio", "live_ratio")
