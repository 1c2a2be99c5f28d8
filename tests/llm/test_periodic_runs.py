"""Repetitive stretches against a search that tries every period, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from ledgerlens.llm.periodic_runs import periodic_runs, run_summary

SCHEMA = "doc_id long, text string, runs string, collapsed long"


def every_run(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        equal = [a == b for a, b in zip(words, words[q:], strict=False)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + q
                part = words[start : start + length]
                if length >= max(6, 4 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def small_texts():
    draw = random.Random(7)
    texts = [None, "", " \n\t", "a", "no no no no no", "no no no no no no", "ab " * 3000, "a b a b a b a b\x0b a\n\nb c"]
    texts += ["é 日本 " * 4 + "x", "one two three " * 2 + "four", "A a " * 8, "a a a a a a b " * 5]
    for _ in range(300):
        letters, size = draw.choice((1, 2, 3, 6)), draw.randrange(70)
        words = [draw.choice("abcdef"[:letters]) for _ in range(size)]
        again = draw.randrange(1, 9)
        texts.append(" ".join(words[:again] * (size // again) + words))
    return texts


def test_runs_equal_an_exhaustive_search(spark):
    texts = small_texts()
    docs = spark.createDataFrame([(i % 200, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).coalesce(2)
    found = periodic_runs(docs).collect()
    assert len(found) == len(texts)
    for row, text in zip(found, texts, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = every_run(words)
        assert [tuple(r) for r in row.runs] == runs, text
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        assert row.collapsed == " ".join(kept)


def test_summary_names_the_most_repeated_run(spark):
    text = "a b c a b c a b c a b c x y x y x y x y x y z z"
    rows = spark.createDataFrame([(1, text, "", 0), (None, None, "", 0)], SCHEMA)
    runs, none = run_summary(periodic_runs(rows)).orderBy("doc_id", ascending=False).collect()
    assert tuple(runs)[:6] == (1, 2, 12, 10, 2, 5000)
    assert runs.runs_sha256 == hashlib.sha256(b"0,12,3\n12,10,2\n").hexdigest()
    assert runs.collapsed_sha256 == hashlib.sha256(b"a b c x y z z").hexdigest()
    assert tuple(none)[:6] == (None, 0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_documents(spark):
    assert run_summary(periodic_runs(spark.createDataFrame([], SCHEMA))).count() == 0
