"""One value per distinct word of a corpus, brought back to every position that holds the word.

Most of a corpus repeats few words, so work per distinct word (encoding it,
counting it, scoring it) is far cheaper than work per position. The distinct
words still grow with the corpus and fit no broadcast. So documents travel as
*blocks*: the block's dictionary of words, and for each position the word's
number in that dictionary. Only dictionaries move to where words meet:

1. :func:`pack_blocks` turns documents into blocks, one shuffle by block;
2. :func:`ask` deals each dictionary's words out by hash, so that equal words
   of all blocks meet; :func:`resolve_words` computes the value of each distinct
   word once and answers every block in the order it asked;
3. :func:`join_back` hands each block its documents and word values.

A very frequent word costs one dictionary entry per block, not one row per
position, so no task gets a hot word's positions. Blocks must come out equal if
Spark computes a lost part again; a table scan gives that. A block's number
follows from its content, so documents that came in another order end the job
instead of getting other words' values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in a block, unless one document has more: bounds a task's memory.
BLOCK_BYTES = 16 << 20
#: Text that is measured or searched at once, unless one document has more.
PART_BYTES = 4 << 20
#: Text whose words meet in one bucket, on average: bounds the memory of the task that takes it.
BUCKET_BYTES = 256 << 20
BLOCK_SCHEMA = "block long, docs binary, codes binary, words binary"
ASKED_SCHEMA = "bucket long, block long, asked binary"
ANSWER_SCHEMA = "bucket long, block long, answer binary"


def to_bytes(**arrays: pa.Array) -> bytes:
    """Columns of equal length as one compressed binary value."""
    batch = pa.record_batch(list(arrays.values()), names=list(arrays))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_bytes(value: bytes) -> pa.RecordBatch:
    """The columns that :func:`to_bytes` wrote."""
    return pa.ipc.open_stream(value).read_next_batch()


def free_unused() -> None:
    """Hand back memory that Arrow keeps from finished work: workers live on, and an executor's tasks share its memory."""
    pa.default_memory_pool().release_unused()


def text_slices(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """A batch cut so that no part of several rows has more than ``most`` bytes in ``text``."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    a = 0
    while a < batch.num_rows:
        b = max(a + 1, int(np.searchsorted(size, (size[a - 1] if a else 0) + most, "right")))
        yield batch.slice(a, b - a)
        a = b


def text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text, so that a task's working memory is bounded too."""
    for batch in batches:
        yield from text_slices(batch, PART_BYTES)


def word_buckets(words: pa.Array, buckets: int) -> np.ndarray:
    """A bucket for each word from its length, first eight and last eight bytes."""
    if not len(words):
        return np.zeros(0, np.int64)
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.concatenate([np.zeros(8, np.uint8), np.frombuffer(words.buffers()[2], np.uint8), np.zeros(8, np.uint8)])
    eight = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    size = np.diff(offsets)
    unused = (8 * (8 - np.minimum(size, 8))).astype(np.uint64)
    keep = size > 0
    head = np.where(keep, eight[offsets[:-1] + 8] << np.where(keep, unused, 0), 0)
    tail = np.where(keep, eight[offsets[1:]] >> np.where(keep, unused, 0), 0)
    mixed = (head * np.uint64(0x9E3779B97F4A7C15)) ^ (tail * np.uint64(0xC2B2AE3D27D4EB4F)) ^ size.astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)


def _block_number(codes: bytes, words: bytes, place: int) -> int:
    """A number for a block that changes with its words, their order, and its place among all blocks."""
    digest = xxhash.xxh3_64(codes, seed=place)
    digest.update(words)
    return int.from_bytes(digest.digest(), signed=True)


def require_rows(side: pa.Table) -> None:
    """End the job if a block's documents or its answers are missing: its content changed when it was packed again."""
    if not side.num_rows:
        raise RuntimeError("documents came in another order when they were read again; write them to a table first")


def pack_blocks(
    docs: DataFrame,
    cut: Callable[[pa.Array], tuple[pa.Array, np.ndarray]],
    partitions: int,
    weight: str | None = None,
) -> DataFrame:
    """Documents as blocks of up to 16 MB of text, dealt out by block.

    ``docs`` holds ``text`` and the columns that come back with each document.
    ``cut`` gives the words of a batch of texts and each text's first position.
    With ``weight``, a boolean column, each dictionary entry carries how often
    it stands in documents where that column is true.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 32
        for batch in (part for whole in batches for part in text_slices(whole, BLOCK_BYTES)):
            texts = batch.column("text")
            words, first = cut(texts)
            coded = words.dictionary_encode()
            codes = coded.indices.to_numpy(zero_copy_only=False)
            entries = {"word": coded.dictionary}
            if weight:
                counted = np.repeat(batch.column(weight).to_numpy(zero_copy_only=False).astype(bool), np.diff(first))
                entries["n"] = pa.array(np.bincount(codes[counted], minlength=len(coded.dictionary)))
            rest = {c: batch.column(c) for c in batch.schema.names if c != "text"}
            packed = [
                to_bytes(**rest, words=pa.array(np.diff(first))),
                to_bytes(code=pa.array(codes.astype(np.int32))),
                to_bytes(**entries),
            ]
            row = [pa.array([_block_number(*packed[1:], place)]), *(pa.array([x], pa.binary()) for x in packed)]
            yield pa.record_batch(row, names=["block", "docs", "codes", "words"])
            place += 1
            free_unused()

    return docs.mapInArrow(pack, BLOCK_SCHEMA).repartition(partitions, "block")


def ask(blocks: DataFrame, partitions: int) -> DataFrame:
    """Deal out the entries of every block's dictionary by word: ``bucket``, ``block``, ``asked``."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("words"), strict=True):
                entries = from_bytes(packed.as_buffer())
                yield dealt_rows(entries, word_buckets(entries.column("word"), partitions), block, partitions)

    # All columns go in, so that the plan equals join_back's and Spark shuffles the blocks once.
    return blocks.mapInArrow(deal, ASKED_SCHEMA).repartition(partitions, "bucket")


def dealt_rows(entries: pa.RecordBatch, bucket: np.ndarray, block: int, partitions: int) -> pa.RecordBatch:
    """One row for each bucket that gets entries of a block; inside a bucket they keep their order."""
    order = np.argsort(bucket, kind="stable")
    entries = entries.take(pa.array(order))
    edges = np.searchsorted(bucket[order], np.arange(partitions + 1))
    full = np.flatnonzero(np.diff(edges))
    parts = [entries.slice(edges[b], edges[b + 1] - edges[b]) for b in full]
    asked = [to_bytes(**dict(zip(x.schema.names, x.columns, strict=True))) for x in parts]
    columns = [pa.array(full, pa.int64()), pa.array([block] * len(full), pa.int64()), pa.array(asked, pa.binary())]
    return pa.record_batch(columns, names=["bucket", "block", "asked"])


def gathered(rows: pa.Table) -> tuple[pa.RecordBatch, np.ndarray]:
    """All entries asked for in a bucket, end to end, and where each block's begin."""
    asked = [from_bytes(x.as_buffer()) for x in rows.column("asked")]
    return pa.Table.from_batches(asked).combine_chunks(), np.cumsum([0, *map(len, asked)])


def answer_rows(rows: pa.Table, values: pa.Array, edges: np.ndarray) -> pa.Table:
    """Answer each block of a bucket with its share of ``values``."""
    answers = [to_bytes(value=values.slice(a, b - a)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.table({"bucket": rows["bucket"], "block": rows["block"], "answer": pa.array(answers, pa.binary())})


def resolve_words(asked: DataFrame, value_of: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Compute a value for each distinct word with ``value_of`` and answer every block's dictionary."""

    def answer(rows: pa.Table) -> pa.Table:
        entries, edges = gathered(rows)
        coded = entries["word"].combine_chunks().dictionary_encode()
        return answer_rows(rows, value_of(coded.dictionary).take(coded.indices), edges)

    return asked.groupBy("bucket").applyInArrow(answer, ANSWER_SCHEMA)


def join_back(
    blocks: DataFrame,
    answers: DataFrame,
    assemble: Callable[[pa.RecordBatch, np.ndarray, np.ndarray, pa.Array], pa.Table],
    schema: str,
    partitions: int,
) -> DataFrame:
    """Give each block's documents their word values.

    ``assemble`` gets the documents' columns, the index of each document's
    first position (and the end), each position's entry, and the entries' values.
    """

    def join(block: pa.Table, answered: pa.Table) -> pa.Table:
        require_rows(block)
        docs = from_bytes(block.column("docs")[0].as_buffer())
        codes = from_bytes(block.column("codes")[0].as_buffer()).column(0).to_numpy()
        words = from_bytes(block.column("words")[0].as_buffer()).column("word")
        first = np.concatenate([[0], np.cumsum(docs.column("words").to_numpy())])
        if not len(words):
            return assemble(docs, first, codes, None)
        require_rows(answered)
        order = np.argsort(word_buckets(words, partitions), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        answered = answered.sort_by("bucket").column("answer")
        values = pa.concat_arrays([from_bytes(x.as_buffer()).column("value") for x in answered])
        return assemble(docs, first, place[codes], values)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(join, schema)


def bucket_count(docs: DataFrame) -> int:
    """Buckets for the words of ``docs``: as many as its ``text`` needs, and no fewer than shuffle partitions."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(shuffle_partitions(docs), -(-size // BUCKET_BYTES))


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
