"""Order MinHash: document fingerprints that notice the order of the text, not only its parts.

Every k-mer of words, or of characters in runs too long for a word, is numbered by its occurrence, so repeats count.  Hashes deal the numbered
k-mers into bins.  The ``PER_BIN`` smallest of a bin are put back into text order and hashed as a
tuple, which survives only if the k-mers and their order both do.  The share of equal tuples between
two fingerprints therefore falls with the edit distance of their texts.

All steps are array functions over one row; a k-mer travels as a long that holds 33 bits of its
hash above its place, so that sorting needs no comparator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from riskloom.operators.ordering import running_totals, with_position
from riskloom.session import materialize

WORDS = r"\S+"
LONG_RUN = r"\S{25}"
_WORD = r"(?<!\S)\S{1,24}+(?!\S)"
WORDS_AND_PIECES = rf"(?=({_WORD}|\S{{1,8}}))(?:{_WORD}|\S)"
"""Words of up to 24 characters; longer runs, as in scripts without spaces, give eight characters from each place on."""
K = 2
BINS_LOG2 = 6
PER_BIN = 2
_PLACE_BITS = 31
_PLACE = (1 << _PLACE_BITS) - 1


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("long"))


def _hash_bits(packed: Column) -> Column:
    return F.shiftright(packed, _PLACE_BITS)


def _bin(packed: Column) -> Column:
    return F.shiftright(packed, 64 - BINS_LOG2)


def _changes(rows: Column, part) -> Column:
    """Places of a sorted array where ``part`` differs from the element before."""
    return F.filter(F.sequence(F.lit(0), F.size(rows) - 1),
                    lambda i: (i == 0) | (part(F.get(rows, i)) != part(F.get(rows, i - 1))))


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column: an array of ints, one per filled bin, the bin in the top bits.

    NULL and texts without a word give an empty array.  Equal texts have equal fingerprints.  Each
    step is a column of its own because Spark then computes it once and sorts longs natively.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != name]
    grams, numbered, ordered, chosen = (f"__{name}_{step}" for step in ("grams", "numbered", "ordered", "chosen"))
    body = F.coalesce(text, F.lit(""))
    out = docs.select(*kept, F.when(body.rlike(LONG_RUN), F.regexp_extract_all(body, F.lit(WORDS_AND_PIECES), F.lit(1)))
                      .otherwise(F.regexp_extract_all(body, F.lit(WORDS), F.lit(0))).alias(chosen))
    out = out.select(*kept, F.transform(chosen, lambda w, i: F.xxhash64(
        w, *[F.coalesce(F.get(chosen, i + n), F.lit("")) for n in range(1, K)])).alias(grams))
    out = out.select(*kept, grams, F.sort_array(F.transform(grams, _packed)).alias(numbered))
    runs = F.when(F.size(numbered) > 0, _changes(F.col(numbered), _hash_bits)).otherwise(F.array().cast("array<int>"))
    out = out.select(*kept, grams, numbered, runs.alias(chosen))
    occurrence = F.flatten(F.transform(chosen, lambda start, r: F.sequence(
        F.lit(0), F.coalesce(F.get(chosen, r + 1), F.size(numbered)) - start - 1)))
    out = out.select(*kept, grams, F.sort_array(F.zip_with(numbered, occurrence, lambda x, occurred: _packed(
        F.xxhash64(_hash_bits(x), occurred), x.bitwiseAND(F.lit(_PLACE))))).alias(ordered))
    out = out.select(*kept, grams, F.filter(ordered, lambda x, i: (i < PER_BIN) | (
        _bin(x) != _bin(F.get(ordered, i - PER_BIN)))).alias(chosen))
    heads = F.when(F.size(chosen) > 0, _changes(F.col(chosen), _bin)).otherwise(F.array().cast("array<int>"))

    def entry(head: Column) -> Column:
        own = F.filter(F.slice(chosen, head + 1, PER_BIN), lambda x: _bin(x) == _bin(F.get(chosen, head)))
        places = F.array_sort(F.transform(own, lambda x: x.bitwiseAND(F.lit(_PLACE)).cast("int")))
        hashed = F.xxhash64(F.transform(places, lambda p: F.get(grams, p)))
        low = hashed.bitwiseAND(F.lit((1 << (32 - BINS_LOG2)) - 1))
        return (F.shiftleft(_bin(F.get(chosen, head)), 32 - BINS_LOG2).bitwiseOR(low)).cast("int")

    return out.select(*kept, F.transform(heads, entry).alias(name))


def likeness(left: str, right: str) -> Column:
    """Share of equal tuples among the bins that either fingerprint fills; 1 for two empty fingerprints."""
    bins = lambda c: F.transform(c, lambda x: F.shiftright(x, 32 - BINS_LOG2))
    filled = F.size(F.array_union(bins(left), bins(right)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / filled)


def as_text(fingerprint: str) -> Column:
    """Eight hexadecimal digits for each tuple."""
    return F.array_join(F.transform(fingerprint, lambda x: F.right(F.lpad(F.hex(x), 16, "0"), F.lit(8))), "")


def edit_sensitivity(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare every fingerprint with that of an edited text and of another document.

    The edited text has its last half (rounded down, in code points) replaced by as many from the start
    of the next document by falling id; after the smallest id comes the largest.  Where ids repeat or are
    NULL, every row still gets one of its own: rows are numbered first, by id, then text, NULL ids before
    all others, and the number decides which one is next.
    Returns (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next).
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    if not texts.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        rows = materialize(texts.select(F.col("doc_id").alias("own_id"), "text", F.monotonically_increasing_id().alias("row")), "numbered-texts")
        keys = rows.select("own_id", "row", F.col("own_id").isNotNull().cast("int").alias("named"), F.coalesce(
            "own_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("hash"))
        numbers = materialize(with_position(keys, ["named", "id", "hash", "row"], name="number").select("own_id", "row", "number"), "text-numbers")
        compared = _edit_sensitivity(rows.join(numbers.select("row", "number"), "row").select(F.col("number").alias("doc_id"), "text"))
        named = numbers.select("own_id", F.col("number").alias("doc_id"))
        return compared.join(named, "doc_id").withColumn("doc_id", F.col("own_id")).drop("own_id")
    return _edit_sensitivity(texts)


def _edit_sensitivity(texts: DataFrame) -> DataFrame:
    """``edit_sensitivity`` for (doc_id, text) without NULL or repeated ids."""
    prints = materialize(with_fingerprint(texts.withColumn("n_chars", F.length("text").cast("long")), "text", "print")
                         .drop("text"), "fingerprints")
    largest = prints.agg(F.max("doc_id")).first()[0]
    order = materialize(running_totals(prints.select("doc_id", "n_chars"), ["doc_id"], previous={"next_id": "doc_id"})
                        .select("doc_id", "n_chars", F.coalesce("next_id", F.lit(largest)).alias("next_id")), "order")
    starts = (texts.join(order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("of"), "n_chars"), "doc_id")
              .select("of", "n_chars", F.expr("left(text, cast(n_chars div 2 as int))").alias("start")))
    edited = (texts.join(starts, F.col("doc_id") == F.col("of"))
              .select("doc_id", F.concat(F.expr("left(text, cast(n_chars - n_chars div 2 as int))"), "start").alias("edited")))
    edited = with_fingerprint(edited.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "edited_print").drop("edited")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("print").alias("next_print"))
    return (edited.join(prints, "doc_id").join(order.drop("n_chars"), "doc_id").join(following, "next_id")
            .select("doc_id", "n_chars", "edited_sha256", as_text("print").alias("fingerprint"),
                    as_text("edited_print").alias("edited_fingerprint"), likeness("print", "edited_print").alias("near_edited"),
                    likeness("print", "next_print").alias("near_next")))
