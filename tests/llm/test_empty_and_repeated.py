"""Text operators on empty tables, unlabelled rows and repeated or missing ids.  All texts are made up for the tests."""

import hashlib
import os

import corpus_pipeline

from riskloom.llm import byte_bpe, language, order_minhash, quality, toxicity

LABELLED = "text string, label int"


def test_models_without_labelled_rows_decide_nothing(spark):
    texts = spark.createDataFrame([("some words",), (None,), ("",), ("123",)], "text string")
    model = language.train(spark.createDataFrame([("words", None)], "text string, lang string"))
    assert {tuple(r.found) for r in texts.select(language.predicted(model, "text").alias("found")).collect()} == {("und", 0.0)}
    none = spark.createDataFrame([], LABELLED)
    good = quality.good_probability(quality.train(none), "text")
    toxic = toxicity.toxic_probability(toxicity.train(none), "text")
    assert [tuple(r) for r in texts.select(good, toxic).collect()] == [(0.5, 0.5), (0.5, 0.0), (0.5, 0.0), (0.5, 0.5)]
    assert texts.limit(0).select(good, toxic).count() == 0


def test_the_pipeline_takes_an_empty_table_and_odd_rows(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(1, "an item of the benchmark that has ten words in it")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    made = [(1, "a text that stays as it is", "en", "s", 26), (1, "a text that stays as it is", "en", "s", 26), (None, None, None, None, None),
            (2, "", "en", None, 0), (3, "another one without a label", None, "s", 27)]
    for rows, kept in (([], set()), (made, {1, 3})):
        docs = spark.createDataFrame(rows, schema)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, str(tmp_path))
        found = docs.collect()
        assert {r.doc_id for r in found} == kept and len(found) == len(kept) and all(r.restored for r in found)


def test_every_row_is_edited_once_whatever_its_id(spark):
    rows = [(1, "aaaa"), (2, "bbbb"), (2, "bbbb"), (2, "cccccc"), (None, "dd"), (5, None)]
    found = order_minhash.edit_sensitivity(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _ in rows)
    possible = {hashlib.sha256((own[:len(own) - len(own) // 2] + other[:len(own) // 2]).encode()).hexdigest()
                for own in ("aaaa", "bbbb", "cccccc", "dd", "") for other in ("aaaa", "bbbb", "cccccc", "dd", "")}
    assert {r.edited_sha256 for r in found} <= possible
    unique = [(k, t) for k, t in enumerate(["one two", "three", "four five six"])]
    by_id = {r.doc_id: r.edited_sha256 for r in order_minhash.edit_sensitivity(spark.createDataFrame(unique, "doc_id long, text string")).collect()}
    assert by_id[0] == hashlib.sha256(b"one fou").hexdigest() and by_id[1] == hashlib.sha256(b"thron").hexdigest()
    assert order_minhash.edit_sensitivity(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_cuts_pass_through_the_window(monkeypatch):
    bpe = byte_bpe.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    seen, stream = [], bpe.merge_stream
    monkeypatch.setattr(bpe, "merge_stream", lambda chunks: stream(seen.append(c) or c for c in chunks))
    text = "short words and " + "x" * 2000
    assert "".join(bpe.decode_parts(bpe.encode_parts(text))) == text
    assert b"".join(seen).decode() == text
