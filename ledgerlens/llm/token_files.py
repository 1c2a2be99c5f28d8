"""Flat token files: write documents as them, and count documents' tokens by their separators.

A flat token file holds nothing but token ids, two little-endian bytes each,
every document followed by one end-of-document id. It has no index: where
documents lie shows only in the end ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.word_table import text_parts
from ledgerlens.llm.words import TextEncoder, load_tokenizer

#: Ids that one search looks at.
BLOCK_IDS = 1 << 20


def flat_ids(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """The ids of every ``text`` as the bytes that a flat file holds, without the end id.

    Texts are encoded in parts of bounded size: an executor's tasks share its memory.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    tokenizer.encode_special_tokens = True
    encoder = TextEncoder(tokenizer)
    for part in text_parts(batches):
        ids, edges = encoder.encode(part.column("text"))
        if len(ids) and (ids.max() > 0xFFFF or (ids == end_id).any()):
            raise ValueError(f"a token id is over 65535, or equals the end-of-document id {end_id}")
        edges = pa.py_buffer((edges * 2).astype(np.int32))
        rows = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, edges, pa.py_buffer(ids.astype("<u2"))])
        yield pa.record_batch([rows], names=["value"])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the ids of every ``text`` of ``docs`` to flat files in the new folder ``path``.

    Each task writes one file, in the order of its rows. Null and empty texts
    leave just their end id. Special tokens' strings in a text are ordinary
    text here, so a special ``end_id`` never comes from a text; any other id
    that does is refused. Needs a vocabulary of at most 65,536 ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return flat_ids(batches, tokenizer_path, end_id)

    # The text writer ends each row with its line separator, byte for byte: here that is the end id.
    end = int(end_id).to_bytes(2, "little").decode("latin-1")
    rows = docs.select("text").mapInArrow(encode, "value binary")
    rows.select(F.col("value").cast("string")).write.option("encoding", "ISO-8859-1").option("lineSep", end).text(path)


def document_ends(ids: np.ndarray, end_id: int, block: int = BLOCK_IDS) -> tuple[np.ndarray, np.ndarray, bool]:
    """Start and length of every document in a file's ids, and whether the last one lacks its end id.

    Each block is searched for the end id in one vector operation. A document
    that runs over blocks starts after the last end id before it: a running
    maximum over the blocks' last end ids.
    """
    found = [np.flatnonzero(ids[a : a + block] == end_id) + a for a in range(0, len(ids), block)]
    last = np.maximum.accumulate([-1, *(b[-1] if len(b) else -1 for b in found)])
    starts = [np.append(before, b[:-1]) + 1 for before, b in zip(last[:-1], found, strict=True) if len(b)]
    starts = np.concatenate([*starts, np.zeros(0, np.int64)]).astype(np.int64)
    ends = np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64)
    unended = bool(last[-1] + 1 < len(ids))
    if unended:
        starts, ends = np.append(starts, last[-1] + 1), np.append(ends, len(ids) - 1)
    return starts, ends - starts + 1, unended


def count_tokens(spark: SparkSession, path: str, end_id: int) -> DataFrame:
    """Token count of every document in the flat token files of the folder ``path``.

    Returns ``file``, ``place`` (the document's number in its file, from 0),
    ``start`` (index in the file of its first token), ``n_tokens`` (with the end
    id) and ``ended``. Ids after a file's last end id are one more document,
    with ``ended`` false. Empty files hold no documents. One task reads a file,
    which must be under 2 GB, Spark's limit for a value.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                ids = np.frombuffer(content.as_buffer(), "<u2")
                starts, sizes, unended = document_ends(ids, end_id)
                ended = np.arange(len(starts)) < len(starts) - unended
                columns = [pa.array([name] * len(starts), pa.string()), np.arange(len(starts)), starts, sizes, ended]
                yield pa.record_batch(
                    [pa.array(c) for c in columns], names=["file", "place", "start", "n_tokens", "ended"]
                )

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    return files.select("path", "content").mapInArrow(
        search, "file string, place long, start long, n_tokens long, ended boolean"
    )
