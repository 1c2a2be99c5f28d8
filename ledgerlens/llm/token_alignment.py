"""Line up the tokens that two tokenizers make of the same text, and count which ids go together.

Two tokens are *linked* where their bytes end at the same place. Such pairs are
few, whatever the size of the corpus: of two tokens that end together, the
shorter one's bytes end the longer one, so there are no more pairs than the
vocabularies have suffixes (under a million for vocabularies of 50,000). Hence
all distinct pairs fit a table in every task:

1. a first pass lines up all documents and notes each task's distinct pairs
   with their counts;
2. a minimal perfect hash numbers the distinct pairs; each task's counts become
   a dense vector, and the vectors are summed in a tree;
3. a second pass lines up the documents again and looks its links' counts up.

Inside a task each distinct word is encoded once. A word starts at a space
after a visible character, where neither tokenizer joins bytes across.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import byte_pieces
from ledgerlens.llm.perfect_hash import PerfectHash
from ledgerlens.llm.tables import stored
from ledgerlens.llm.word_table import text_slices
from ledgerlens.llm.words import cut_words, encode_distinct, load_tokenizer, text_buffer

#: Vectors that one task adds up at a time.
FAN_IN = 16
#: Text whose distinct words are encoded together, unless one document has more.
AT_ONCE = 10 << 20


class Tokenizers:
    """A byte-level tokenizer and a piece tokenizer, with the bytes of all their tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor

        self.bytes = load_tokenizer(byte_path)
        self.bytes.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        self.space = self.pieces.piece_to_id("▁")
        self.byte_tokens = byte_pieces(self.bytes)
        ids = range(self.pieces.get_piece_size())
        self.piece_tokens = pa.array([self._piece(i) for i in ids], pa.large_binary())

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Each word's ids under both tokenizers. Every word begins with a space, which the second adds itself."""
        texts = [w[1:] for w in words.cast(pa.large_string()).to_pylist()]
        ids = [x or [self.space] for x in self.pieces.encode(texts, num_threads=1)]
        edges = np.cumsum([0, *map(len, ids)])
        flat = np.fromiter((i for x in ids for i in x), np.int32, int(edges[-1]))
        return encode_distinct(self.bytes, words), pa.LargeListArray.from_arrays(pa.array(edges), pa.array(flat))


class Words(NamedTuple):
    """The distinct words of a batch, lined up. Words that a tokenizer changes have no tokens."""

    whole: np.ndarray
    tokens: tuple[np.ndarray, np.ndarray]
    #: Index of each word's first link (and the end), and the links as byte token id << 32 | piece id.
    first: np.ndarray
    links: np.ndarray
    #: Every link's group of tokens, as text.
    groups: pa.Array


def _ends(ids: pa.Array, tokens: pa.Array, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flat ids of the whole words, each one's end as word << 32 | bytes, and how many every word has."""
    counts = np.diff(ids.offsets.to_numpy())
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    word = np.repeat(np.arange(len(counts)), counts)
    end = np.cumsum(pc.binary_length(tokens).to_numpy()[flat])
    before = np.concatenate([[0], end])[np.cumsum(counts) - counts]
    keep = whole[word]
    return flat[keep], (word << 32 | end - before[word])[keep], np.where(whole, counts, 0)


def _spelled(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The bytes that each word's tokens make up."""
    joined = tokens.take(ids.flatten())
    at = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1][ids.offsets.to_numpy()]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(at), joined.buffers()[2]])


def _groups(ids: np.ndarray, last: np.ndarray) -> pa.Array:
    """Ids joined by commas, in groups that end at the indexes ``last``."""
    edges = pa.array(np.append(0, last + 1), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(edges, pa.array(ids).cast(pa.string())), ",")


def align_words(tokenizers: Tokenizers, words: pa.Array, *, groups: bool) -> Words:
    """Line up the tokens of every word."""
    first_ids, second_ids = tokenizers.encode(words)
    same = [pc.equal(_spelled(first_ids, tokenizers.byte_tokens), words)]
    same.append(pc.equal(_spelled(second_ids, tokenizers.piece_tokens), words))
    whole = pc.and_(*same).to_numpy(zero_copy_only=False)
    a, a_end, a_count = _ends(first_ids, tokenizers.byte_tokens, whole)
    b, b_end, b_count = _ends(second_ids, tokenizers.piece_tokens, whole)
    shared, in_a, in_b = np.intersect1d(a_end, b_end, assume_unique=True, return_indices=True)
    first = np.searchsorted(shared >> 32, np.arange(len(words) + 1))
    links = a[in_a].astype(np.int64) << 32 | b[in_b]
    texts = pc.binary_join_element_wise(_groups(a, in_a), _groups(b, in_b), "|") if groups else None
    return Words(whole, (a_count, b_count), first, links, texts)


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of a space and the text, each with the space before it, and each text's first word's index."""
    spaced = pc.binary_join_element_wise("", texts, " ")
    words, first = cut_words(spaced)
    data, _ = text_buffer(spaced)
    starts = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1] if len(words) else np.zeros(1, np.int64)
    keep = np.ones(len(starts), bool)
    keep[:-1] = data[starts[:-1]] == 0x20
    kept = starts[keep]
    words = pa.Array.from_buffers(pa.large_binary(), len(kept) - 1, [None, pa.py_buffer(kept), pa.py_buffer(data)])
    return words, np.searchsorted(kept, starts[first])


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the stretches of ``values`` that begin at ``first``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[first])


class _Batch:
    """The texts of a batch with their lined-up words."""

    def __init__(self, tokenizers: Tokenizers, texts: pa.Array, *, groups: bool = False):
        words, first = spaced_words(texts)
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        self.words = align_words(tokenizers, coded.dictionary, groups=groups)
        filled = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) > 0
        readable = filled & (_sums(~self.words.whole[codes], first) == 0)
        self.codes = codes[np.repeat(readable, np.diff(first))]
        self.first = np.concatenate([[0], np.cumsum(np.where(readable, np.diff(first), 0))])

    def per_text(self, value: np.ndarray) -> np.ndarray:
        """Sums over each text of a value of every distinct word."""
        return _sums(value[self.codes], self.first)


def _pair_counts(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Distinct linked pairs of each task, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*paths)
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in (part for batch in batches for part in text_slices(batch, AT_ONCE)):
            batch = _Batch(tokenizers, part.column("text"))
            times = np.bincount(batch.codes, minlength=len(batch.words.whole))
            times = np.repeat(times, np.diff(batch.words.first))
            found = times > 0
            pairs, place = np.unique(np.append(pairs, batch.words.links[found]), return_inverse=True)
            summed = np.zeros(len(pairs), np.int64)
            np.add.at(summed, place, np.append(counts, times[found]))
            counts = summed
        yield pa.record_batch([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    return docs.select("text").mapInArrow(count, "pair long, n long")


def _tree_sum(pairs: DataFrame, numbers: PerfectHash) -> np.ndarray:
    """The total count of every numbered pair."""
    shared = pairs.sparkSession.sparkContext.broadcast(numbers)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            np.add.at(counts, shared.value.find(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([counts.tobytes()])], names=["part", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(len(shared.value), np.int64)
        for value in rows.column("counts"):
            total += np.frombuffer(value.as_buffer(), np.int64)
        return pa.table({"part": rows.column("part").slice(0, 1), "counts": [total.tobytes()]})

    width, schema = pairs.rdd.getNumPartitions(), "part long, counts binary"
    vectors = pairs.mapInArrow(dense, schema)
    while width > 1:
        width = -(-width // FAN_IN)
        vectors = vectors.withColumn("part", F.col("part") % width).groupBy("part").applyInArrow(add, schema)
    return sum((np.frombuffer(r.counts, np.int64) for r in vectors.collect()), np.zeros(len(numbers), np.int64))


def align_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How a byte-level tokenizer's tokens line up with a piece tokenizer's, in every whole text.

    Both read a space and the text. Where a token of each ends at the same
    byte, the two are linked and the text is cut, so that every group of tokens
    between two cuts spells the same bytes in both. A link's count is how often
    its two ids are linked in all documents.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``;
    ``n_a`` and ``n_b``, tokens of each kind; ``n_groups``; ``n_links``;
    ``n_best``, links whose count is the highest that their piece id has with
    any partner; ``count_sum``, the counts of all links; and ``groups_sha256``,
    the digest of all groups as ``a1,a2|b1;a3|b2,b3``. Texts that are null,
    empty or not spelled alike by both tokenizers have zeros and an empty
    digest, and add nothing to the counts. A null or repeated ``doc_id`` is
    kept; other columns are not read.
    """
    paths = (byte_path, piece_path)
    pairs = stored(_pair_counts(docs, paths), "token_pairs")
    numbers = PerfectHash(pairs.select("pair").distinct().toPandas()["pair"].to_numpy(np.int64))
    counts = _tree_sum(pairs, numbers)
    partner = (numbers.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(partner.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, partner, counts)
    table = docs.sparkSession.sparkContext.broadcast((numbers, counts, counts == highest[partner]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, (numbers, counts, best) = Tokenizers(*paths), table.value
        for part in (part for batch in batches for part in text_slices(batch, AT_ONCE)):
            batch = _Batch(tokenizers, part.column("text"), groups=True)
            words = batch.words
            at = numbers.find(words.links)
            links = batch.per_text(np.diff(words.first))
            by_word = pc.binary_join(pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), words.groups), ";")
            in_text = pa.ListArray.from_arrays(pa.array(batch.first, pa.int32()), by_word.take(pa.array(batch.codes)))
            groups = pc.binary_join(in_text, ";")
            columns = {
                "doc_id": part.column("doc_id"),
                "n_a": batch.per_text(words.tokens[0]),
                "n_b": batch.per_text(words.tokens[1]),
                "n_groups": links,
                "n_links": links,
                "n_best": batch.per_text(_sums(best[at] & (at >= 0), words.first)),
                "count_sum": batch.per_text(_sums(np.where(at >= 0, counts[at], 0), words.first)),
                "groups_sha256": [hashlib.sha256(g.as_buffer()).hexdigest() if len(g.as_buffer()) else "" for g in groups],
            }
            yield pa.record_batch([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns.values()], names=list(columns))

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long"
    return docs.select("doc_id", "text").mapInArrow(look_up, schema + ", n_best long, count_sum long, groups_sha256 string")
