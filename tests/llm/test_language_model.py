"""The byte model against plain recursive context-tree weighting, on short texts made up for the tests."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import language_model
from ledgerlens.llm.context_tree import text_grams
from ledgerlens.llm.language_model import text_scores
from ledgerlens.llm.words import lower_words
from ledgerlens.session import shared_dir

TEXTS = ["the cat sat", "the  Cat\nran", "a dog sat", "", "the cow", None, "a cat sat", "zz é q"]
LEARNED = 5


def sign(text):
    """The commonest two last bytes of a word; ties to the largest."""
    endings = Counter(((b"\0" + w)[-1], (b"\0" + w)[-2]) for w in text.split())
    return max(endings, key=lambda e: (endings[e], e)) if endings else (0, 0)


def decisions(text):
    """Every bit of a text with its contexts, shortest first."""
    end = sign(text)
    data = b"".join(w + b" " for w in text.split()) + b"\n"
    for i, byte in enumerate(data):
        before = [*data[:i][::-1], 0x20, *[0] * 5][:5]
        for bit in range(8):
            asked = (bit, byte >> (8 - bit))
            yield [(asked, *before[:d]) for d in range(6)] + [(asked, *before, *end)], byte >> (7 - bit) & 1


def plain_scores(texts, learned):
    """Natural log probability of each text's bytes under the tree of the learned ones."""
    counts, children = {}, {}
    for text in learned:
        for path, one in decisions(text):
            for depth, node in enumerate(path):
                counts.setdefault(node, [0, 0])[one] += 1
                if depth:
                    children.setdefault(path[depth - 1], set()).add(node)

    def own(node):
        p, seen = 1.0, [0, 0]
        for answer, times in enumerate(counts[node]):
            for _ in range(times):
                p *= (seen[answer] + 0.5) / (sum(seen) + 1)
                seen[answer] += 1
        return p

    def weighted(node):
        below = children.get(node)
        return (own(node) + math.prod(map(weighted, below))) / 2 if below else own(node)

    def chance(path, one):
        p = None
        for node in reversed([n for n in path if n in counts]):
            estimate = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
            share = own(node) / 2 / weighted(node) if node in children else 1.0
            p = estimate if p is None else share * estimate + (1 - share) * p
        p = 0.5 if p is None else p
        return p if one else 1 - p

    return [sum(math.log(chance(path, one)) for path, one in decisions(t)) for t in texts]


def test_scores_equal_plain_context_tree_weighting(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    plain = [(t or "").lower().encode() for t in TEXTS]
    signs = Counter(map(sign, plain[:LEARNED]))
    unseen = language_model._UNSEEN
    cost = [math.log((signs[sign(t)] + unseen) / (LEARNED + unseen * 65536)) for t in plain]
    expected = [(a + b) / math.log(10) for a, b in zip(plain_scores(plain, plain[:LEARNED]), cost, strict=True)]
    found = {r.doc_id: r.score for r in text_scores(docs, F.col("doc_id") < LEARNED).collect()}
    assert [found[i] for i in range(len(TEXTS))] == pytest.approx(expected, rel=1e-6)


def test_blocks_and_their_questions_are_made_and_kept_once(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    folder = Path(shared_dir(spark), "ledgerlens")
    before = set(folder.glob("*"))
    scores = text_scores(docs, F.col("doc_id") < LEARNED)
    assert len(scores.collect()) == len(TEXTS)
    ran = scores._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert [ran.count(f"MapInArrow {step}(") for step in ("pack", "deal")] == [1, 1]
    assert set(folder.glob("*")) == before


def test_tables_without_rows_and_models_without_texts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    assert text_scores(docs.limit(0), F.lit(True)).collect() == []
    rows = {r.doc_id: r for r in text_scores(docs, F.lit(None).cast("boolean")).collect()}
    assert {(r.train_tokens, r.n_known) for r in rows.values()} == {(0, 0)}
    assert rows[3].score == pytest.approx(-math.log10(2**8 * 2**16)) and rows[3].base_score == pytest.approx(0)


def test_grams_of_a_block_are_counted_whole(monkeypatch):
    words, first = lower_words(pa.array(["b a b", "", "a b a b a b", None, "é" * 50]), b"\n")
    coded, learn = words.dictionary_encode(), np.array([True, True, False, False, True])
    grams, start = text_grams(words, first)
    expected = Counter(dict.fromkeys(grams.tolist(), 0))
    expected.update(grams[np.repeat(learn, np.diff(start))].tolist())
    for size in (1, 8, 1 << 20):
        monkeypatch.setattr(language_model, "GRAM_BYTES", size)
        found, n = language_model.block_grams(first, coded.indices.to_numpy(), coded.dictionary, learn)
        assert found.tolist() == sorted(expected) and n.tolist() == [expected[g] for g in sorted(expected)]
