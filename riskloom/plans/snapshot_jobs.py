"""Snapshot jobs: the save / load / list / rollback cycle on a fresh store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.snapshots import SnapshotStore
from riskloom.plans.common import cleaned, train_and_stream
from riskloom.plans.sql_text import CLEAN_SQL, STREAM_SQL, TRAIN_SQL
from riskloom.schemas import CLEAN_COLUMNS
from riskloom.session import work_dir

STREAM_COLUMNS = [c for c in CLEAN_COLUMNS if c != "Class"]


def _three_saves(spark: SparkSession, root: str) -> tuple[SnapshotStore, DataFrame]:
    store = SnapshotStore(spark, work_dir(spark, "snapshots"))
    train, stream = train_and_stream(spark, root)
    store.save(cleaned(spark, root), request_id="history")
    store.save(train.select(*CLEAN_COLUMNS), request_id="train")
    store.save(stream.select(*STREAM_COLUMNS), metadata={"note": "stream"}, request_id="stream")
    return store, train.select(*CLEAN_COLUMNS)


def version_save(spark: SparkSession, root: str) -> DataFrame:
    """Manifest after saving the history, its train part and its stream part."""
    store, _ = _three_saves(spark, root)
    return store.manifest()


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))::BIGINT"


VERSION_SAVE_SQL = (
    f"SELECT 'v0001' AS version, 1::BIGINT AS seq, {_count(CLEAN_SQL)} AS row_count, false AS is_current, "
    f"NULL::VARCHAR AS metadata UNION ALL SELECT 'v0002', 2, {_count(TRAIN_SQL)}, false, NULL "
    f"UNION ALL SELECT 'v0003', 3, {_count(STREAM_SQL)}, true, '{{\"note\": \"stream\"}}'")


def version_load(spark: SparkSession, root: str) -> DataFrame:
    """The current version after the three saves: the stream part, unchanged."""
    store, _ = _three_saves(spark, root)
    return store.load().select(*STREAM_COLUMNS)


VERSION_LOAD_SQL = f"SELECT {', '.join(STREAM_COLUMNS)} FROM ({STREAM_SQL})"


def version_list(spark: SparkSession, root: str) -> DataFrame:
    """Every version with its location, size and times."""
    store, _ = _three_saves(spark, root)
    return store.list_versions()


def version_rollback(spark: SparkSession, root: str) -> DataFrame:
    """Roll back to v0001, refuse v0003 and v0007, load, save the train part again; the manifest after."""
    store, train = _three_saves(spark, root)
    accepted = store.rollback("v0001")
    refused_later = store.rollback("v0003")
    refused_unknown = store.rollback("v0007")
    if not accepted or refused_later or refused_unknown:
        raise RuntimeError("rollback outcome differs from the expected pointer rules")
    store.load().count()
    store.save(train, request_id="train-again")
    return store.manifest().select("version", "seq", "row_count", "is_current")


VERSION_ROLLBACK_SQL = (
    f"SELECT 'v0001' AS version, 1::BIGINT AS seq, {_count(CLEAN_SQL)} AS row_count, false AS is_current "
    f"UNION ALL SELECT 'v0002', 2, {_count(TRAIN_SQL)}, false UNION ALL SELECT 'v0003', 3, {_count(STREAM_SQL)}, false "
    f"UNION ALL SELECT 'v0004', 4, {_count(TRAIN_SQL)}, true")
