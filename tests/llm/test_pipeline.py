"""The corpus pipeline and its near-duplicate stage on documents made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ledgerlens.llm.simhash import near_duplicates, one_of_each_group

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, print string, row int, root long"


def story(seed, words=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioulnrst") for _ in range(draw.randrange(2, 9))) for _ in range(words)) + "."


def rows(spark, *pairs):
    return spark.createDataFrame([(i, t, "en", "web", 1, "p", 2, 3) for i, t in pairs], SCHEMA)


def kept(docs):
    return sorted((r.doc_id or 0, r.text or "") for r in one_of_each_group(docs).collect())


def test_unrelated_documents_that_share_an_id_stay(spark):
    a, b, c = story(1), story(2), story(3)
    assert kept(rows(spark, (1, a), (5, b), (5, a))) == sorted([(1, a), (5, b)])
    assert kept(rows(spark, (1, a), (1, b), (1, a), (2, b), (3, c), (3, c))) == sorted([(1, a), (1, b), (3, c)])
    assert kept(rows(spark, (None, a), (None, a), (4, c))) == sorted([(0, a), (0, a), (4, c)])


def test_ids_may_be_text(spark):
    docs = spark.createDataFrame([("b", story(1)), ("a", story(1)), ("c", story(2))], "doc_id string, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {"a": "a", "b": "a", "c": "c"}
    assert sorted(r.doc_id for r in one_of_each_group(docs).collect()) == ["a", "c"]


@pytest.mark.parametrize("filled", [True, False])
def test_pipeline_handles_odd_and_no_documents(spark, tmp_path, tables_dir, filled):
    given = [(i, story(i)) for i in range(20)]
    secret = story(50) + " password = Tr0ub4dor-example-3x9 " + story(51)
    item = story(60, 30)
    odd = [(20, story(3)), (20, story(70)), (21, None), (22, ""), (23, secret), (24, story(61) + " " + item + " " + story(62)), (None, story(71))]
    rows(spark, *(given + odd if filled else [])).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, 0) for i in range(15)] if filled else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in found]
    if not filled:
        assert ids == []
        return
    assert set(range(20)) | {23} <= set(ids)
    assert ids.count(20) == 1 and 24 not in ids
