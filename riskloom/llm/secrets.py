"""Secret scans: credential patterns, judged by how many owners hold the same value.

Patterns alone cannot tell a live key from the sample key of a manual.  The corpus can: a value
that many owners hold was copied from somewhere public, one that stays with an owner looks live.
Everything here is SQL functions and joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, functions as F

from riskloom.llm.arrays import let, running_sum
from riskloom.session import materialize


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    value: int = 0
    """Group of the pattern that holds the secret itself."""
    least: int = 0
    """Matches with a shorter secret are dropped; they still use up their text."""


KINDS = (
    Kind("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    Kind("access", r"AKIA[A-Z0-9]{14,}"),
    Kind("hex", r"[0-9a-f]{16,}"),
)
MIXED = Kind("mixed", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{20,}")
"""Long runs of mixed letters and digits: reported only where they stay with few owners."""
ALL_KINDS = (*KINDS, MIXED)
MOST_OWNERS, MOST_REPOSITORIES = 4, 20
"""A value held by more owners, in more repositories, is a widely copied example."""


def matches(text: Column, number: int, kind: Kind) -> Column:
    """Array of (start, kind, end, value) for the kind's matches, leftmost first; places count code points.

    The text between matches and the matches themselves alternate, so their lengths give the places.
    """
    def spans(found: Column) -> Column:
        gaps = F.transform(F.split(text, kind.pattern, -1), lambda g: F.length(g).cast("long"))
        values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.value)) if kind.value else found
        ends = let(gaps, lambda gaps: running_sum(F.transform(found, lambda m, i: F.length(m) + gaps[i])))
        return F.filter(F.zip_with(F.arrays_zip(found.alias("match"), values.alias("value")), ends, lambda m, end: F.struct(
            (end - F.length(m["match"])).alias("start"), F.lit(number).alias("kind"), end.alias("end"),
            m["value"].alias("value"))), lambda s: F.length(s["value"]) >= kind.least)

    nothing = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string>>")
    return let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
               lambda found: F.when(F.size(found) > 0, spans(found)).otherwise(nothing))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k.name) for k in ALL_KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def ownership(candidates: DataFrame, value: str, repository: str, owner: str) -> DataFrame:
    """(value, owners, repositories): how many distinct owners, and repositories of theirs, hold each value.

    Every step adds up before it shuffles, so a value that fills the corpus costs a row per task.
    """
    places = candidates.groupBy(value, owner, repository).agg(F.lit(1).alias("one"))
    return (places.groupBy(value, owner).agg(F.count("one").alias("repositories"))
            .groupBy(value).agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str = "doc_id",
         owner: str = "source") -> DataFrame:
    """Find secrets in whole texts and judge each by who else holds its value.

    Returns for every document: ``doc_id``; ``n_assign``, ``n_access``, ``n_hex``; ``base_spans`` and
    ``spans``, lists of kind:start:end by start, the second with the mixed runs that stay with few
    owners; ``n_live`` and ``n_copied``, how many spans hold owner-specific and widely copied values;
    and ``copied``, the digests of all widely copied values, those of mixed runs included.  A NULL text counts as empty.  Repeated rows give
    repeated results, and a NULL owner or repository counts as one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = F.concat(*[matches(body, n, kind) for n, kind in enumerate(ALL_KINDS)])
    hashed = F.transform(found, lambda s: F.struct(s["start"], s["kind"], s["end"], F.sha2(s["value"], 256).alias("value")))
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("version"),
                                   F.col(repository).alias("repository"), F.col(owner).alias("owner"),
                                   F.sort_array(hashed).alias("found")), "candidates")
    each = rows.where(F.size("found") > 0).select("doc_id", "version", "repository", "owner", F.explode("found").alias("s"))
    held = ownership(each.select(F.col("s.value").alias("value"), "repository", "owner"), "value", "repository", "owner")
    copied = (F.col("owners") > MOST_OWNERS) & (F.col("repositories") > MOST_REPOSITORIES)
    listed = (F.col("s.kind") < len(KINDS)) | ~copied
    judged = (each.withColumn("value", F.col("s.value")).join(held, "value")
              .groupBy("doc_id", "version").agg(
                  F.sort_array(F.collect_set(F.when(listed, F.struct("s.start", "s.kind", "s.end", copied.alias("copied"))))
                               ).alias("spans"),
                  F.collect_set(F.when(copied, F.col("value"))).alias("copied")))
    base = F.filter("found", lambda s: s["kind"] < len(KINDS))
    r, j = rows.alias("r"), judged.alias("j")
    counts = [F.size(F.filter("found", lambda s: s["kind"] == n)).cast("long").alias(f"n_{k.name}")
              for n, k in enumerate(KINDS)]
    spans = F.coalesce("j.spans", F.array())
    return (r.join(j, F.col("r.doc_id").eqNullSafe(F.col("j.doc_id")) & (F.col("r.version") == F.col("j.version")), "left")
            .select("r.doc_id", *counts, _listed(base).alias("base_spans"), _listed(spans).alias("spans"),
                    F.size(F.filter(spans, lambda s: ~s["copied"])).cast("long").alias("n_live"),
                    F.size(F.filter(spans, lambda s: s["copied"])).cast("long").alias("n_copied"),
                    F.coalesce("j.copied", F.array().cast("array<string>")).alias("copied")))


def redact(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str = "doc_id",
           owner: str = "source", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns, with ``mask`` in place of every secret except widely copied examples."""
    copied = (scan(docs, doc_id, text, repository, owner).where(F.size("copied") > 0)
              .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("copied"))).alias("copied")))

    d, c = docs.alias("d"), copied.alias("c")
    kept = F.coalesce("c.copied", F.array().cast("array<string>"))

    def masked(body: Column, kind: Kind) -> Column:
        def rebuilt(found: Column) -> Column:
            values = F.regexp_extract_all(body, F.lit(kind.pattern), F.lit(kind.value)) if kind.value else found
            shown = F.zip_with(found, values, lambda m, v: F.when(
                (F.length(v) < kind.least) | F.array_contains(kept, F.sha2(v, 256)), m).otherwise(
                F.concat(F.substr(m, F.lit(1), F.length(m) - F.length(v)), F.lit(mask))))
            return F.array_join(F.zip_with(F.split(body, kind.pattern, -1), shown,
                                           lambda gap, m: F.concat(gap, F.coalesce(m, F.lit("")))), "")
        return let(F.regexp_extract_all(body, F.lit(kind.pattern), F.lit(0)),
                   lambda found: F.when(F.size(found) > 0, rebuilt(found)).otherwise(body))

    body = F.col(f"d.{text}")
    for kind in ALL_KINDS:
        body = let(body, partial(lambda kind, b: masked(b, kind), kind))
    return (d.join(c, F.col(f"d.{doc_id}").eqNullSafe(F.col("c.doc_id")), "left")
            .select(*[body.alias(text) if name == text else F.col(f"d.`{name}`") for name in docs.columns]))
