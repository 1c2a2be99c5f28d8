"""Find stretches in which a text says the same words over and over, and keep one saying of each.

A *run* is a stretch of words with a smallest period q (words q apart are
equal) that holds at least six words and four periods and that no neighbouring
word extends. Every run repeats a Lyndon word, for one of the two orders of the
vocabulary, so the longest Lyndon word at each position is a candidate; it is
extended in both directions by comparing suffixes of the text and of its
reversal in constant time (:mod:`ledgerlens.llm.suffix_tree`).

Trees cost far more than a pass over the words, and most text can't lie in a
run. Every five words inside a run stand there again one period on or back, so
trees are built only of stretches whose fives all recur near by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.suffix_tree import SharedPrefixes, SuffixTree
from ledgerlens.llm.word_table import text_parts
from ledgerlens.llm.words import space_words

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Words compared at once to rule stretches out. Right for runs of the two sizes above.
_GRAM = 5
_FOUND = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _next_smaller(order: np.ndarray) -> np.ndarray:
    """For each suffix the next one in the text that comes earlier in ``order``."""
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    ranks, found, open_ = rank.tolist(), [len(order)] * len(order), []
    for i, r in enumerate(ranks):
        while open_ and ranks[open_[-1]] > r:
            found[open_.pop()] = i
        open_.append(i)
    return np.array(found)


def runs_of(codes: np.ndarray) -> np.ndarray:
    """All runs of a sequence of word numbers: rows of start, length and period, by start, then period."""
    n = len(codes)
    if n < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(codes.tolist())
    rising = tree.leaves()
    here, then = [], []
    for order in (rising[0], tree.leaves(descending=True)[0]):
        after = _next_smaller(order)[:n]
        at = np.flatnonzero(after < n)
        here.append(at)
        then.append(after[at])
    del tree
    i, j = np.unique(np.stack([np.concatenate(here), np.concatenate(then)]), axis=1)
    right = SharedPrefixes(*rising).lengths(i, j)
    # A run of four periods reaches three periods past one of its roots or more, whatever lies to its left.
    near = right >= (LEAST_PERIODS - 2) * (j - i)
    i, j, right = i[near], j[near], right[near]
    if not len(i):
        return np.zeros((0, 3), np.int64)
    left = SharedPrefixes(*SuffixTree(codes[::-1].tolist()).leaves()).lengths(n - i, n - j)
    found = np.stack([i - left, left + (j - i) + right, j - i], axis=1)
    found = found[found[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * found[:, 2])]
    found = np.unique(found, axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _stretches(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Stretches of words, as rows of start and end, that hold every run of all texts."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    n = len(codes) - _GRAM + 1
    if n < 2:
        return np.zeros((0, 2), np.int64)
    grams = text[:n].copy()
    for k in range(_GRAM):
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n].astype(np.uint64)
    whole = np.flatnonzero(text[:n] == text[_GRAM - 1 :])
    order = whole[np.argsort(grams[whole], kind="stable")]
    far = len(codes) * LEAST_PERIODS
    gap = np.where(grams[order][1:] == grams[order][:-1], np.diff(order), far)
    nearest = np.full(n, far)
    nearest[order] = np.minimum(np.append(gap, far), np.insert(gap, 0, far))
    grams_at = np.flatnonzero(nearest < far)
    for _ in range(4):
        # Fives that overlap or touch make up a stretch; a text's end always parts them.
        new = np.ones(len(grams_at), bool)
        new[1:] = (np.diff(grams_at) > _GRAM) | (text[grams_at[1:]] != text[grams_at[:-1]])
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(grams_at)) - 1 if len(begin) else begin
        spans = np.stack([grams_at[begin], grams_at[last] + _GRAM], axis=1)
        size = np.repeat(spans[:, 1] - spans[:, 0], last - begin + 1)
        near = nearest[grams_at] * LEAST_PERIODS <= size
        if near.all():
            break
        grams_at = grams_at[near]
    return spans[spans[:, 1] - spans[:, 0] >= LEAST_WORDS]


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text and the text without its repetitions."""
    words, first = space_words(texts)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    found = [np.zeros((0, 3), np.int64)]
    for a, b in _stretches(codes, first):
        runs = runs_of(codes[a:b])
        found.append(runs + [a, 0, 0])
    runs = np.concatenate(found)
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    edges = np.concatenate([[0], np.cumsum(kept)])[first]
    if not kept.all():
        words = words.filter(pa.array(kept))
    lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), words.cast(pa.string()))
    ends = np.searchsorted(runs[:, 0], first)
    runs[:, 0] -= np.repeat(first[:-1], np.diff(ends))
    rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(_FOUND))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows), pc.binary_join(lists, " ")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every run of every whole text, and the text that says each repeated part once.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``runs`` (array of ``start``, ``length`` and ``period`` in words, by start,
    then period) and ``collapsed`` (the words that no run repeats, joined by one
    space). Null, empty and blank texts have no runs and an empty ``collapsed``;
    a null or repeated ``doc_id`` is kept as it is; other columns are not read.
    A task holds a tree of one repetitive stretch at a time, about 500 bytes a word.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            runs, collapsed = _search(part.column("text"))
            columns = [part.column("doc_id"), runs, collapsed]
            yield pa.record_batch(columns, names=["doc_id", "runs", "collapsed"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    schema += ", runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def _more_repeated(best: Column, run: Column) -> Column:
    """The run with more periods; ``best`` if they have equally many."""
    more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.when(more, run).otherwise(best)


def run_summary(found: DataFrame) -> DataFrame:
    """Per row of :func:`periodic_runs`: the number of runs, the most repeated one, and digests.

    The run with the greatest length per period stands in ``start``,
    ``length``, ``period`` and ``exponent_milli`` (its periods in thousandths),
    the first of equals; they are null without a run.
    """
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    top = F.aggregate("runs", none, _more_repeated)
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", line), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
