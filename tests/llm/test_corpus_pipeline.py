"""Stages of the corpus pipeline on rows with repeated and missing ids.  All texts are made up for the tests."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def prose(seed, words=60):
    return " ".join("".join(random.Random(f"{seed}-{k}").choices("abcdefghij", k=6)) for k in range(words))


def kept(rows):
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rows = [(1, prose(1)), (1, prose(1)), (2, prose(1)), (None, prose(2)), (None, prose(3)), (None, prose(3)),
            (None, prose(4)), (9, prose(4)), (5, prose(5)), (5, prose(6))]
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = [(1, prose(1)), (None, prose(2)), (None, prose(3)), (9, prose(4)), (5, prose(5)), (5, prose(6))]
    assert kept(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == sorted(expected, key=str)


def test_leaks_are_dropped_whatever_their_ids(spark, tmp_path):
    item = prose(20, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(None, prose(7)), (3, prose(8)), (4, None)]
    docs = spark.createDataFrame([*clean, (None, f"{prose(9)} {item}"), (3, f"{item} {prose(10)}")], SCHEMA)
    assert kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == sorted(clean, key=str)
