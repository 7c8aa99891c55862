"""Which model serves, and how it came to: an append-only table of events.

Every event belongs to a cycle (one run of a monitoring or training job) and is recorded once, so a job
that starts again after a failure finds what it has already done.  The serving model is the one of the
last 'serving' or 'promotion' event; nothing else changes it.  The table assumes a single writer.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from riskloom.sources.files import exists

EVENT_SCHEMA = ("seq bigint, cycle string, kind string, run_id string, replaced_run_id string, bundle string, "
                "detail string, at timestamp")
POINTS = ("serving", "promotion")


class ModelRegistry:
    """Events under ``root/events`` and room for bundles and runs beside them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def events(self) -> DataFrame:
        path = f"{self.root}/events"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], EVENT_SCHEMA)
        return self.spark.read.schema(EVENT_SCHEMA).parquet(path)

    def find(self, cycle: str, kind: str) -> Row | None:
        """The event of that kind in a cycle, if it has happened."""
        return self.events().where((F.col("cycle") == cycle) & (F.col("kind") == kind)).orderBy("seq").first()

    def serving(self) -> Row | None:
        """The event that made the present model the serving one."""
        return self.events().where(F.col("kind").isin(*POINTS)).orderBy(F.desc("seq")).first()

    def last_retrain(self) -> dt.datetime | None:
        return self.events().where("kind = 'retrain'").agg(F.max("at")).first()[0]

    def promotions(self) -> DataFrame:
        """(run_id, replaced_run_id, at) of every promotion, in order."""
        return self.events().where("kind = 'promotion'").orderBy("seq").select("run_id", "replaced_run_id", "at")

    def record(self, cycle: str, kind: str, at: dt.datetime, run_id: str | None = None, bundle: str | None = None,
               detail: dict | None = None) -> Row:
        """Record an event, or return the one that the cycle has recorded before.

        An event that changes the serving model also names the run that it replaces.
        """
        known = self.find(cycle, kind)
        if known is not None:
            return known
        before = self.serving() if kind in POINTS else None
        seq = (self.events().agg(F.max("seq")).first()[0] or 0) + 1
        row = (seq, cycle, kind, run_id, before["run_id"] if before else None, bundle, json.dumps(detail) if detail else None, at)
        self.spark.createDataFrame([row], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/events")
        return self.find(cycle, kind)
