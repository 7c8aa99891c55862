"""Jobs over the transaction history: cleaning, ordering, splits, features and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import StructType

from riskloom.operators.cleaning import clean_transactions as clean_rows, drop_copies
from riskloom.operators.features import (add_time_features, amount_stats as fit_amount_stats,
                                         apply_amount_features, engineer_features as build_features)
from riskloom.operators.quantiles import approx_quantiles, exact_quantiles
from riskloom.operators.sampling import (sample_rows, shuffle_positions,
                                         stratified_split as split_by_class, time_order as order_rows)
from riskloom.plans.common import cleaned, split_history
from riskloom.plans.sql_text import CLEAN_SQL, SPLIT_SQL
from riskloom.schemas import CARD_TXN_SCHEMA, CLEAN_COLUMNS, INPUT_COLUMNS, V_COLUMNS
from riskloom.session import materialize, work_dir
from riskloom.sources.messages import encode_messages
from riskloom.sources.tables import read_csv_by_header, read_table, table_path, write_report


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw history with its declared schema, clean it and write it as the processed dataset."""
    out = work_dir(spark, "processed")
    cleaned(spark, root).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(*CLEAN_COLUMNS)


CLEAN_TRANSACTIONS_SQL = CLEAN_SQL


def load_csv_history(spark: SparkSession, path: str) -> DataFrame:
    """Load the raw history from CSV files, clean it and write it in time order as the processed dataset.

    Returns the written rows with ``position``, their place in (Time, txn_id) order.  The files of the
    dataset hold consecutive stretches of that order.
    """
    raw = read_csv_by_header(spark, path, StructType([f for f in CARD_TXN_SCHEMA if f.name in CLEAN_COLUMNS]))
    ordered = order_rows(materialize(clean_rows(raw), "loaded-history"))
    out = work_dir(spark, "processed")
    ordered.repartitionByRange("position").sortWithinPartitions("position").write.parquet(out)
    return spark.read.parquet(out).select("txn_id", "position", *[c for c in CLEAN_COLUMNS if c != "txn_id"])


LOAD_CSV_HISTORY_SQL = (
    f"SELECT txn_id, row_number() OVER (ORDER BY Time, txn_id) - 1 AS position, * EXCLUDE (txn_id) FROM ({CLEAN_SQL})")
"""What loading gives for CSV files that hold the history's table."""


def deduplicate_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the cleaned history without double-loaded transactions as the processed dataset.

    Otherwise one copy could be trained on and another tested on.  ``out/report`` says how many rows went,
    counted while the dataset is written.
    """
    out = out or work_dir(spark, "deduplicated")
    counts = Observation("copies")
    drop_copies(cleaned(spark, root)).observe(
        counts, F.count(F.lit(1)).alias("kept"), F.coalesce(F.sum("copies"), F.lit(0)).alias("rows")).write.parquet(f"{out}/rows")
    kept, rows = counts.get["kept"], counts.get["rows"]
    write_report(spark.createDataFrame([(rows, kept, rows - kept)], "rows long, kept long, removed long"), f"{out}/report")
    return spark.read.parquet(f"{out}/rows")


DEDUPLICATE_HISTORY_SQL = (
    f"WITH g AS (SELECT {', '.join(INPUT_COLUMNS)}, max(txn_id) AS txn_id, count(*) AS copies, sum(Class)::BIGINT AS fraud, "
    f"arg_max(Class, txn_id) AS Class FROM ({CLEAN_SQL}) GROUP BY ALL) "
    f"SELECT txn_id, {', '.join(V_COLUMNS)}, Amount, Time, Class, copies, "
    "CASE WHEN Class = 1 THEN copies - fraud ELSE fraud END AS other_label FROM g")


def time_order(spark: SparkSession, root: str) -> DataFrame:
    """0-based position of every cleaned row in (Time, txn_id) order."""
    return order_rows(cleaned(spark, root)).select("txn_id", "position")


TIME_ORDER_SQL = f"SELECT txn_id, row_number() OVER (ORDER BY Time, txn_id) - 1 AS position FROM ({CLEAN_SQL})"


def chronological_data_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """First 80% in time order keep labels as training data; the rest become the replay stream.

    Writes the train part with all cleaned columns and the stream part without ``Class`` to ``out``, and a
    report of the classes in the train part, which are counted while it is written.
    """
    s = split_history(spark, root)
    out = out or work_dir(spark, "split")
    counts = Observation("train classes")
    (s.where(F.col("part") == "train").select(*CLEAN_COLUMNS)
     .observe(counts, F.count(F.lit(1)).alias("total"), F.count_if(F.col("Class") == 1).alias("fraud")).write.parquet(f"{out}/train"))
    total, fraud = counts.get["total"], counts.get["fraud"]
    write_report(spark.createDataFrame([(total, total - fraud, fraud, fraud / total if total else None)],
                                       "total long, normal long, fraud long, fraud_ratio double"), f"{out}/report")
    s.where(F.col("part") == "stream").select(*[c for c in CLEAN_COLUMNS if c != "Class"]).write.parquet(
        f"{out}/stream")
    train = spark.read.parquet(f"{out}/train").select("txn_id", "Class")
    stream = spark.read.parquet(f"{out}/stream").select("txn_id", F.lit(None).cast("int").alias("Class"))
    pos = s.select("txn_id", "position", "part")
    return pos.join(train.unionByName(stream), "txn_id").select("txn_id", "position", "part", "Class")


CHRONOLOGICAL_DATA_SPLIT_SQL = (
    f"SELECT txn_id, position, part, CASE WHEN part = 'train' THEN Class END AS Class FROM ({SPLIT_SQL})")


def class_counts(df: DataFrame) -> DataFrame:
    total = F.count(F.lit(1))
    return df.agg(total.alias("total"), F.count_if(F.col("Class") == 0).alias("normal"),
                  F.count_if(F.col("Class") == 1).alias("fraud")).select(
        "total", "normal", "fraud", F.try_divide(F.col("fraud").cast("double"), F.col("total")).alias("fraud_ratio"))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Normal and fraud counts and the fraud share of the cleaned history."""
    return class_counts(cleaned(spark, root))


CLASS_DISTRIBUTION_SQL = (
    "SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE Class = 0)::BIGINT AS normal, "
    "count(*) FILTER (WHERE Class = 1)::BIGINT AS fraud, "
    "CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE Class = 1)) / count(*) END AS fraud_ratio "
    f"FROM ({CLEAN_SQL})")


def time_features(spark: SparkSession, root: str) -> DataFrame:
    """Gap to the previous transaction in time order, clipped to one day, and its log."""
    return add_time_features(cleaned(spark, root)).select("txn_id", "time_diff", "time_diff_log")


_GAP = "least(greatest(coalesce(Time - lag(Time) OVER (ORDER BY Time, txn_id), 0), 0), 86400)"
TIME_FEATURES_SQL = (
    f"SELECT txn_id, g AS time_diff, ln(1 + g) AS time_diff_log FROM (SELECT txn_id, {_GAP} AS g FROM ({CLEAN_SQL}))")


def amount_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median and 95th percentile of the cleaned amounts."""
    return fit_amount_stats(cleaned(spark, root))


AMOUNT_STATS_SQL = (
    "SELECT avg(Amount) AS mean_amt, quantile_cont(Amount, 0.5) AS median_amt, "
    f"quantile_cont(Amount, 0.95) AS threshold_95 FROM ({CLEAN_SQL})")


def amount_features(spark: SparkSession, root: str) -> DataFrame:
    """Amount features of every cleaned row, scaled by the table's own statistics."""
    c = cleaned(spark, root)
    return apply_amount_features(c.select("txn_id", "Amount"), fit_amount_stats(c)).select(
        "txn_id", "log_amount", "amt_to_mean_ratio", "amt_to_median_ratio", "is_high_amount")


def _amount_feature_sql(stats_from: str, rows_from: str) -> str:
    return (
        "SELECT txn_id, CASE WHEN Amount > -1 THEN ln(1 + Amount) END AS log_amount, "
        "CASE WHEN mean_amt = 0 THEN NULL ELSE Amount / mean_amt END AS amt_to_mean_ratio, "
        "CASE WHEN median_amt = 0 THEN NULL ELSE Amount / median_amt END AS amt_to_median_ratio, "
        "CASE WHEN Amount > threshold_95 THEN 1 ELSE 0 END AS is_high_amount "
        f"FROM ({rows_from}) r CROSS JOIN (SELECT avg(Amount) AS mean_amt, quantile_cont(Amount, 0.5) AS median_amt, "
        f"quantile_cont(Amount, 0.95) AS threshold_95 FROM ({stats_from}))")


AMOUNT_FEATURES_SQL = _amount_feature_sql(CLEAN_SQL, CLEAN_SQL)


def engineer_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 34 model inputs of every cleaned row; amount statistics fitted on the train part only.

    The statistics are kept in ``out`` for other tables.  A table that lacks an input is refused, with all
    missing columns named.
    """
    have = spark.read.parquet(table_path(root, "card_txn")).columns
    if missing := [c for c in INPUT_COLUMNS if c not in have]:
        raise ValueError(f"missing model inputs: {missing}")
    s = split_history(spark, root)
    stats = write_report(fit_amount_stats(s.where(F.col("part") == "train")), out or work_dir(spark, "amount-statistics"))
    return build_features(s.drop("position", "part"), stats)


_TRAIN_ROWS_SQL = f"SELECT * FROM ({SPLIT_SQL}) WHERE part = 'train'"
ENGINEER_FEATURES_SQL = (
    "SELECT a.txn_id, " + ", ".join(f"c.{v}" for v in V_COLUMNS)
    + ", a.log_amount, a.amt_to_mean_ratio, a.amt_to_median_ratio, a.is_high_amount, t.time_diff, t.time_diff_log "
    f"FROM ({_amount_feature_sql(_TRAIN_ROWS_SQL, CLEAN_SQL)}) a "
    f"JOIN ({TIME_FEATURES_SQL}) t USING (txn_id) JOIN ({CLEAN_SQL}) c USING (txn_id)")


PROFILE_COLUMNS = ["Time"] + V_COLUMNS + ["Amount", "Class"]


def profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and per-column count, mean, sample std, min, quartiles and max."""
    return profile_table(cleaned(spark, root), PROFILE_COLUMNS)


def profile_table(df: DataFrame, columns: list[str]) -> DataFrame:
    from riskloom.operators.drift import long_values
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    long = long_values(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, group_by=["column_name"])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(moments, "column_name", "left").join(qs, "column_name", "left").crossJoin(total)
    return out.select("column_name", "total_rows", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      "mean", "std", "min", "q25", "q50", "q75", "max")


PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT count(*) FROM ({CLEAN_SQL}))::BIGINT AS total_rows, "
    f"count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"max({c})::DOUBLE AS max FROM ({CLEAN_SQL})" for c in PROFILE_COLUMNS)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile of amounts within 0.1% rank error; exact mean."""
    c = cleaned(spark, root)
    mean = c.agg(F.avg("Amount").alias("mean_amt"))
    qs = approx_quantiles(c, "Amount", {"median_amt": 0.5, "threshold_95": 0.95})
    return mean.crossJoin(qs).select("mean_amt", "median_amt", "threshold_95")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Train / validation / test (64/16/20) with the fraud share kept, seed 42."""
    return split_by_class(cleaned(spark, root)).select("txn_id", "Class", "split")


def class_weight(spark: SparkSession, root: str) -> DataFrame:
    """negatives / positives of the train split."""
    train = split_by_class(cleaned(spark, root)).where(F.col("split") == "train")
    c = train.agg(F.count_if(F.col("Class") == 0).alias("negatives"), F.count_if(F.col("Class") == 1).alias("positives"))
    return c.select("negatives", "positives",
                    F.try_divide(F.col("negatives").cast("double"), F.col("positives")).alias("scale_pos_weight"))


def sample_exact(spark: SparkSession, root: str) -> DataFrame:
    """A seeded sample of 1,000 cleaned transactions without replacement."""
    return sample_rows(cleaned(spark, root), n=1000).select("txn_id", "Time", "Amount", "Class")


def shuffle(spark: SparkSession, root: str) -> DataFrame:
    """Seeded permutation of the cleaned history."""
    return shuffle_positions(cleaned(spark, root)).select("txn_id", "position")


UNION_COLUMNS = (["txn_id", "pred_id", "transaction_id"] + INPUT_COLUMNS
                 + ["Class", "prediction", "fraud_probability", "prediction_time", "model_version", "inference_time"])


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned history and prediction log stacked by column name (UNION ALL)."""
    log = read_table(spark, root, "score_log")
    return cleaned(spark, root).unionByName(log, allowMissingColumns=True).select(*UNION_COLUMNS)


UNION_BY_NAME_SQL = (
    "SELECT " + ", ".join(UNION_COLUMNS) + " FROM ("
    f"SELECT txn_id, NULL::BIGINT AS pred_id, NULL::VARCHAR AS transaction_id, {', '.join(INPUT_COLUMNS)}, Class, "
    "NULL::INTEGER AS prediction, NULL::DOUBLE AS fraud_probability, NULL::TIMESTAMPTZ AS prediction_time, "
    f"NULL::VARCHAR AS model_version, NULL::DOUBLE AS inference_time FROM ({CLEAN_SQL}) "
    f"UNION ALL SELECT NULL::BIGINT, pred_id, transaction_id, {', '.join(INPUT_COLUMNS)}, NULL::INTEGER, prediction, "
    "fraud_probability, prediction_time, model_version, inference_time FROM score_log)")


def publish_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The stream part as messages: key txn_<id>, value the 30 inputs as JSON; written to a message folder."""
    stream = split_history(spark, root).where(F.col("part") == "stream")
    stream_pos = order_rows(stream.drop("position"))
    msgs = encode_messages(stream_pos)
    out = work_dir(spark, "messages")
    msgs.write.parquet(out)
    return spark.read.parquet(out).select("key", "value", "position")

