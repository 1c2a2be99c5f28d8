"""Score documents with a byte model learned from the corpus, beside a word-frequency baseline."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.context_tree import DEPTH, END, SIGN, Limbs, limb, limb_runs, text_grams, trunk
from ledgerlens.llm.word_table import (
    ANSWER_SCHEMA,
    ASKED_SCHEMA,
    answer_rows,
    bucket_count,
    dealt_rows,
    free_unused,
    from_bytes,
    gathered,
    pack_blocks,
    require_rows,
    to_bytes,
    word_buckets,
)
from ledgerlens.llm.words import lower_words

#: Text whose grams are made at once, unless one document has more.
GRAM_BYTES = 1 << 20
_LN2, _LN10 = np.log(2), np.log(10)
#: Texts that every possible sign counts besides those learned.
_UNSEEN = 2**-12
_SIGNS = 1 << 8 * SIGN
_SIGN_PLACE = np.uint64(8 * (DEPTH + 1))
#: Number of the row of word totals, after 65,536 nodes and as many signs.
_WORDS = 2 * _SIGNS


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in ascending order, and the sum of each one's counts."""
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    first = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
    return grams[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _gram_parts(first: np.ndarray, codes: np.ndarray, words: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """A block's texts in parts of bounded size: which they are, their grams, and each one's first gram."""
    size = pc.binary_length(words).to_numpy(zero_copy_only=False) + 1
    ends = np.cumsum(np.add.reduceat(size[codes], first[:-1]))
    a = 0
    while a < len(ends):
        b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + GRAM_BYTES, "right")))
        yield slice(a, b), *text_grams(words.take(pa.array(codes[first[a] : first[b]])), first[a : b + 1] - first[a])
        a = b


def block_grams(first: np.ndarray, codes: np.ndarray, words: pa.Array, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block's distinct grams in ascending order, and how often each stands in the texts to learn from.

    Parts are merged once as many new grams wait as are known, so no more than twice the distinct ones are held.
    """
    known, waiting, size = (np.zeros(0, np.uint64), np.zeros(0, np.int32)), [], 0
    for texts, grams, start in _gram_parts(first, codes, words):
        learned = np.repeat(learn[texts], np.diff(start))
        for chosen, times in ((learned, 1), (~learned, 0)):
            part, n = np.unique(grams[chosen], return_counts=True)
            waiting.append((part, n.astype(np.int32) * np.int32(times)))
            size += len(part)
        if size > len(known[0]):
            known, waiting, size = _summed(*map(np.concatenate, zip(known, *waiting, strict=True))), [], 0
    return _summed(*map(np.concatenate, zip(known, *waiting, strict=True))) if waiting else known


def _opened(docs: pa.Scalar, codes: pa.Scalar, words: pa.Scalar) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, pa.RecordBatch]:
    """A block's documents, each one's first position, every position's word, and the words."""
    docs, codes, words = (from_bytes(x.as_buffer()) for x in (docs, codes, words))
    return docs, np.concatenate([[0], np.cumsum(docs.column("words").to_numpy())]), codes.column(0).to_numpy(), words


def _gram_buckets(grams: np.ndarray, partitions: int) -> np.ndarray:
    """A bucket for each gram by its limb; they follow those of the words."""
    return ((limb(grams) * np.uint64(0x9E3779B1) >> np.uint64(7)) % np.uint64(partitions)).astype(np.int64) + partitions


def _ask(blocks: DataFrame, partitions: int) -> DataFrame:
    """Deal out every block's distinct words and distinct grams, each with its learned count ``n``."""

    def questions(block: int, *packed: pa.Scalar) -> Iterator[pa.RecordBatch]:
        docs, first, codes, words = _opened(*packed)
        yield dealt_rows(words, word_buckets(words.column("word"), partitions), block, partitions)
        learn = docs.column("learn").to_numpy(zero_copy_only=False)
        grams, n = block_grams(first, codes, words.column("word"), learn)
        rows = pa.record_batch([pa.array(grams), pa.array(n)], names=["gram", "n"])
        yield dealt_rows(rows, _gram_buckets(grams, partitions), block, 2 * partitions)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *packed in zip(*(batch.column(c) for c in ("block", "docs", "codes", "words")), strict=True):
                yield from questions(block.as_py(), *packed)
                free_unused()

    return blocks.mapInArrow(deal, ASKED_SCHEMA).repartition(partitions, "bucket")


def _counted_words(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Learned counts of a bucket's distinct words, each entry's word, and where each block's entries begin."""
    entries, edges = gathered(rows)
    coded = entries["word"].combine_chunks().dictionary_encode()
    at = coded.indices.to_numpy()
    return np.bincount(at, entries["n"].to_numpy(), len(coded.dictionary)), at, edges


def _counted_grams(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A bucket's distinct grams, their learned counts, each entry's gram, and where each block's entries begin."""
    entries, edges = gathered(rows)
    grams, at = np.unique(entries["gram"].to_numpy(), return_inverse=True)
    return grams, np.bincount(at, entries["n"].to_numpy(), len(grams)), at, edges


def _sum_up(asked: DataFrame, partitions: int) -> DataFrame:
    """What all buckets need to know, in one row: ``tokens`` and ``distinct``, the learned words, and ``top``.

    ``top`` holds the sums of the tree's nodes of depth 1, then the learned texts of each sign: 131,072 at most.
    """

    def total(rows: pa.Table) -> pa.Table:
        if rows["bucket"][0].as_py() < partitions:
            n = _counted_words(rows)[0]
            columns = [np.array([x]) for x in (_WORDS, n.sum(), np.count_nonzero(n), 0)]
        else:
            grams, counts, _, _ = _counted_grams(rows)
            ends = (grams & np.uint64(0xFF) == END[0]) & (counts > 0)
            none = np.zeros(np.count_nonzero(ends))
            texts = ((grams[ends] >> _SIGN_PLACE).astype(np.int64) + _SIGNS, counts[ends], none, none)
            roots = (Limbs(grams[run], counts[run]).roots() for run in limb_runs(grams))
            columns = [np.concatenate(c) for c in zip(*roots, texts, strict=True)]
        node, *sums = columns
        columns = [pa.array(node), *(pa.array(x.astype(np.float64)) for x in sums)]
        return pa.table(columns, names=["node", "zeros", "ones", "below"])

    def pack(rows: pa.Table) -> pa.Table:
        words = pc.equal(rows["node"], _WORDS)
        tokens, distinct = (pc.sum(rows.filter(words)[c]).cast(pa.int64()) for c in ("zeros", "ones"))
        rest = rows.filter(pc.invert(words))
        top = pa.scalar(to_bytes(**{c: rest[c].combine_chunks() for c in rest.column_names}), pa.binary())
        return pa.table([pa.array([x.as_py()], x.type) for x in (tokens, distinct, top)], names=["tokens", "distinct", "top"])

    sums = asked.groupBy("bucket").applyInArrow(total, "node long, zeros double, ones double, below double")
    sums = sums.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below")))
    return sums.groupBy().applyInArrow(pack, "tokens long, distinct long, top binary")


def _answer(asked: DataFrame, sums: DataFrame, partitions: int) -> DataFrame:
    """Each block's answers: the learned count of its words, and the log probability of its grams.

    A text has one end, whose gram also bears the cost of the text's sign.
    """

    def answer(rows: pa.Table, sums: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return answer_rows(rows, pa.array([], pa.float64()), np.zeros(1, np.int64))
        if rows["bucket"][0].as_py() < partitions:
            n, at, edges = _counted_words(rows)
            return answer_rows(rows, pa.array(n[at]), edges)
        node, *sums = (c.to_numpy() for c in from_bytes(sums["top"][0].as_buffer()).columns)
        signs = node >= _SIGNS
        texts = np.bincount(node[signs] - _SIGNS, sums[0][signs], _SIGNS)
        sign_cost = np.log((texts + _UNSEEN) / (texts.sum() + _UNSEEN * _SIGNS))
        top = trunk(node[~signs], *(x[~signs] for x in sums))
        grams, counts, at, edges = _counted_grams(rows)
        value = np.empty(len(grams))
        for run in limb_runs(grams):
            value[run] = Limbs(grams[run], counts[run]).log_probability(top)
        ends = grams & np.uint64(0xFF) == END[0]
        value[ends] += sign_cost[grams[ends] >> _SIGN_PLACE]
        return answer_rows(rows, pa.array(value[at]), edges)

    gram_buckets = F.sequence(F.lit(partitions).cast("long"), F.lit(2 * partitions - 1).cast("long"))
    sums = sums.select(F.explode(gram_buckets).alias("bucket"), "top")
    return asked.groupBy("bucket").cogroup(sums.groupBy("bucket")).applyInArrow(answer, ANSWER_SCHEMA)


def text_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Log probability of every whole text, from the documents where ``learn`` holds.

    Texts are lower-cased (A to Z) and cut at white space; one end follows the
    words. The baseline is the words' smoothed frequency; the model is a tree
    over byte contexts (:mod:`ledgerlens.llm.context_tree`). Everything learned
    stays spread over the cluster: words and contexts meet by shuffle, so it may
    grow with the corpus.

    Returns for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_tokens`` and ``n_known`` (with the end), ``train_tokens``,
    ``base_score`` and ``score`` (both log10), and ``bits_per_byte``, the model's
    code length over the bytes of words and gaps. Null and empty texts hold just their end. If ``learn`` holds
    nowhere, every byte is as likely as any other.
    """
    partitions = bucket_count(docs)
    marked = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = pack_blocks(marked, lambda texts: lower_words(texts, END), partitions, weight="learn")
    asked = _ask(blocks, partitions)
    sums = _sum_up(asked, partitions)

    def join(block: pa.Table, answered: pa.Table) -> pa.Table:
        free_unused()
        require_rows(block)
        require_rows(answered)
        docs, first, codes, words = _opened(*(block[c][0] for c in ("docs", "codes", "words")))
        # The grams of a block take eight times its text, so they are made part by part, twice.
        known, _ = block_grams(first, codes, words.column("word"), np.zeros(len(docs), bool))
        home = np.concatenate([word_buckets(words.column("word"), partitions), _gram_buckets(known, partitions)])
        value = np.empty(len(home))
        answers = [from_bytes(x.as_buffer()).column("value").to_numpy() for x in answered.sort_by("bucket")["answer"]]
        value[np.argsort(home, kind="stable")] = np.concatenate(answers)
        count, weight = value[: len(words)], value[len(words) :]
        base = np.log10(count + 0.5)
        scores, sizes = [], []
        for _, grams, start in _gram_parts(first, codes, words.column("word")):
            order = np.argsort(grams)  # neighbours are found near each other, which takes half the time
            found = np.empty(len(grams))
            found[order] = weight[np.searchsorted(known, grams[order])]
            scores.append(np.add.reduceat(found, start[:-1]))
            sizes.append(np.diff(start))
        score, size = np.concatenate(scores), np.concatenate(sizes)
        return pa.table(
            {
                "doc_id": docs.column("doc_id"),
                "n_tokens": pa.array(np.diff(first)),
                "n_known": pa.array(np.add.reduceat((count > 0).astype(np.int64)[codes], first[:-1])),
                "base_score": pa.array(np.add.reduceat(base[codes], first[:-1])),
                "score": pa.array(score / _LN10),
                "bits_per_byte": pa.array(-score / _LN2 / size),
            }
        )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long"
    schema = f"{schema}, base_score double, score double, bits_per_byte double"
    answers = _answer(asked, sums, partitions)
    scores = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(join, schema)
    smoothed = F.log10(F.col("tokens") + 0.5 * (F.col("distinct") + 1))
    return scores.crossJoin(F.broadcast(sums.select("tokens", "distinct"))).select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.col("tokens").alias("train_tokens"),
        (F.col("base_score") - F.col("n_tokens") * smoothed).alias("base_score"),
        "score",
        "bits_per_byte",
    )
