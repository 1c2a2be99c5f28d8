"""The distinct-word table with many buckets, and with documents that change their order."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from ledgerlens.llm import word_table
from ledgerlens.llm.bpe import encode_decode
from ledgerlens.llm.word_table import ask, join_back, pack_blocks, resolve_words
from ledgerlens.llm.words import lower_words

SCHEMA = "doc_id long, text string"


def test_buckets_follow_the_text(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c é"), (2, None), (3, "b " * 50)], SCHEMA)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    few = {tuple(r) for r in encode_decode(docs, tokenizer, texts=False).collect()}
    assert word_table.bucket_count(docs) == 8 and word_table.bucket_count(docs.limit(0)) == 8
    monkeypatch.setattr(word_table, "BUCKET_BYTES", 8)
    assert word_table.bucket_count(docs) == 14
    assert {tuple(r) for r in encode_decode(docs, tokenizer, texts=False).collect()} == few


def test_another_order_is_no_silent_mistake(spark):
    rows = [(1, "one two"), (2, "three")]
    once, again = (
        pack_blocks(spark.createDataFrame(r, SCHEMA).coalesce(1), lambda t: lower_words(t), 2) for r in (rows, rows[::-1])
    )
    answers = resolve_words(ask(once, 2), lambda words: words)

    def read(docs, first, codes, values):
        return pa.table({"doc_id": docs["doc_id"], "word": values.take(pa.array(codes[first[:-1]])).cast(pa.string())})

    found = join_back(once, answers, read, "doc_id long, word string", 2)
    assert {tuple(r) for r in found.collect()} == {(1, "one"), (2, "three")}
    with pytest.raises(Exception, match="came in another order"):
        join_back(again, answers, read, "doc_id long, word string", 2).collect()
