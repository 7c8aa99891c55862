"""Dataset snapshots: numbered Parquet versions and an append-only manifest.

Each save writes the data to its own folder first and then appends one manifest row; a
rollback appends a pointer row.  The current version is the version of the latest manifest
event, so rollbacks are recorded, numbers only increase, and no version is overwritten.
The manifest assumes a single writer.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, types as T

from riskloom.sources.files import exists, tree_size_and_mtime, write_once

MANIFEST_SCHEMA = T.StructType([
    T.StructField("event_seq", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("version", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("row_count", T.LongType()), T.StructField("metadata", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("schema_json", T.StringType()),
    T.StructField("request_id", T.StringType()), T.StructField("created_at", T.TimestampType()),
])


class SnapshotStore:
    """Versions of tables under ``root``: ``root/_manifest`` plus one data folder per save."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    def _events(self) -> list:
        if not exists(self.spark, self.manifest_path):
            return []
        # The manifest holds one row per save or rollback: metadata, not data.
        return sorted(self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path).collect(),
                      key=lambda r: r["event_seq"])

    def _append(self, row: dict) -> None:
        df = self.spark.createDataFrame([tuple(row[f.name] for f in MANIFEST_SCHEMA)], MANIFEST_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.manifest_path)

    def current(self) -> str | None:
        ev = self._events()
        return ev[-1]["version"] if ev else None

    def save(self, df: DataFrame, version: str | None = None, metadata: dict | None = None,
             request_id: str | None = None) -> str:
        """Save ``df`` as the next ``v%04d`` version (or a named one); returns the version.

        A repeated ``request_id`` returns the version saved by the first request.
        """
        events = self._events()
        saves = [e for e in events if e["kind"] == "save"]
        if request_id is not None:
            for e in saves:
                if e["request_id"] == request_id:
                    return e["version"]
        seq = max([e["seq"] for e in saves], default=0) + 1
        name = version or f"v{seq:04d}"
        if any(e["version"] == name for e in saves):
            raise ValueError(f"version {name} exists")
        rid = request_id or uuid.uuid4().hex
        path = write_once(df, f"{self.root}/data/{name}-{rid[:12]}")
        written = self.spark.read.parquet(path)
        self._append({"event_seq": len(events) + 1, "kind": "save", "version": name, "seq": seq,
                      "row_count": written.count(), "metadata": json.dumps(metadata) if metadata is not None else None,
                      "path": path, "schema_json": written.schema.json(), "request_id": rid,
                      "created_at": dt.datetime.now()})
        return name

    def rollback(self, target: str) -> bool:
        """Point the current version at an earlier saved version; refuse unknown or later ones."""
        events = self._events()
        saves = {e["version"]: e for e in events if e["kind"] == "save"}
        cur = events[-1]["version"] if events else None
        if target not in saves or cur is None or saves[target]["seq"] > saves[cur]["seq"]:
            return False
        t = saves[target]
        self._append({"event_seq": len(events) + 1, "kind": "rollback", "version": target, "seq": t["seq"],
                      "row_count": t["row_count"], "metadata": t["metadata"], "path": t["path"],
                      "schema_json": t["schema_json"], "request_id": uuid.uuid4().hex, "created_at": dt.datetime.now()})
        return True

    def load(self, version: str | None = None) -> DataFrame:
        """A named version, or the current one; a missing version gives an empty table."""
        events = self._events()
        saves = {e["version"]: e for e in events if e["kind"] == "save"}
        name = version or (events[-1]["version"] if events else None)
        if name in saves:
            return self.spark.read.parquet(saves[name]["path"])
        schema = T.StructType.fromJson(json.loads(saves[events[-1]["version"]]["schema_json"])) if events else \
            T.StructType([])
        return self.spark.createDataFrame([], schema)

    def manifest(self) -> DataFrame:
        """version, seq, row_count, is_current, metadata for every saved version."""
        events = self._events()
        cur = events[-1]["version"] if events else None
        rows = [(e["version"], e["seq"], e["row_count"], e["version"] == cur, e["metadata"])
                for e in events if e["kind"] == "save"]
        return self.spark.createDataFrame(rows, "version string, seq bigint, row_count bigint, is_current boolean, "
                                                "metadata string")

    def list_versions(self) -> DataFrame:
        """Every version with its path, size in bytes and creation and modification times, in seq order."""
        events = self._events()
        cur = events[-1]["version"] if events else None
        rows = []
        for e in events:
            if e["kind"] != "save":
                continue
            size, mtime = tree_size_and_mtime(self.spark, e["path"])
            modified = max(dt.datetime.fromtimestamp(mtime / 1000.0), e["created_at"])
            created = min(e["created_at"], modified)
            rows.append((e["version"], e["seq"], e["row_count"], e["version"] == cur, e["path"], size, created,
                         modified))
        return self.spark.createDataFrame(
            rows, "version string, seq bigint, row_count bigint, is_current boolean, path string, size_bytes bigint, "
                  "created_at timestamp, modified_at timestamp").orderBy("seq")

