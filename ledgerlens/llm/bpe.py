"""Encode documents with a byte-level byte-pair tokenizer and decode the ids again."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.word_table import ask, bucket_count, join_back, pack_blocks, resolve_words
from ledgerlens.llm.words import cut_words, encode_distinct, join_ids, load_tokenizer, special_strings

#: Positions whose ids are put together at a time; bounds a task's memory.
POSITIONS_AT_ONCE = 1_000_000


def byte_pieces(tokenizer) -> pa.Array:
    """The bytes of every token id; an id without a piece has none."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = set(special_strings(tokenizer))
    pieces = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for piece, i in tokenizer.get_vocab().items():
        pieces[i] = piece.encode() if piece in special else bytes(byte_of[c] for c in piece)
    return pa.array(pieces, pa.large_binary())


def encode_decode(docs: DataFrame, tokenizer_path: str, *, texts: bool = True) -> DataFrame:
    """Token ids of every whole text, and the text those ids decode to.

    The corpus's distinct words form a table in which each word is encoded
    once; ids join back to the positions of their word. Decoding joins each id
    with its piece of the vocabulary. Both equal what the tokenizer itself does
    with a whole text, special tokens' strings included.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_tokens``, ``ids_sha256`` (ids as little-endian 32-bit integers),
    ``decoded_sha256``, and with ``texts`` also ``ids`` and ``decoded``. Null
    and empty texts have no ids; a null or repeated ``doc_id`` is kept as it is;
    other columns are not read.
    """
    partitions = bucket_count(docs)
    special = special_strings(load_tokenizer(tokenizer_path))

    def encode(words: pa.Array) -> pa.Array:
        return encode_distinct(load_tokenizer(tokenizer_path), words)

    def assemble(rows: pa.RecordBatch, first: np.ndarray, codes: np.ndarray, word_ids: pa.Array) -> pa.Table:
        pieces = byte_pieces(load_tokenizer(tokenizer_path))
        out: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": [], "ids": [], "decoded": []}
        a = 0
        while a < rows.num_rows:
            b = max(a + 1, int(np.searchsorted(first, first[a] + POSITIONS_AT_ONCE, "right")) - 1)
            b = min(b, rows.num_rows)
            if first[b] > first[a]:
                ids, edges = join_ids(codes[first[a] : first[b]], first[a : b + 1] - first[a], word_ids)
                joined = pieces.take(pa.array(ids))
                data = memoryview(joined.buffers()[2])
                at = np.frombuffer(joined.buffers()[1], np.int64)[edges]
            else:
                ids, edges = np.zeros(0, np.int32), np.zeros(b - a + 1, np.int64)
                data, at = memoryview(b""), edges
            for i, j, s, e in zip(edges[:-1], edges[1:], at[:-1], at[1:], strict=True):
                out["n_tokens"].append(int(j - i))
                out["ids_sha256"].append(hashlib.sha256(ids[i:j].astype("<u4")).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(data[s:e]).hexdigest())
                if texts:
                    out["ids"].append(ids[i:j])
                    out["decoded"].append(bytes(data[s:e]).decode())
            a = b
        columns = {"doc_id": rows.column("doc_id"), "n_tokens": pa.array(out["n_tokens"], pa.int64())}
        columns |= {c: pa.array(out[c], pa.string()) for c in ("ids_sha256", "decoded_sha256")}
        if texts:
            columns |= {"ids": pa.array(out["ids"], pa.list_(pa.int32())), "decoded": pa.array(out["decoded"], pa.string())}
        return pa.table(columns)

    blocks = pack_blocks(docs.select("doc_id", "text"), lambda texts: cut_words(texts, special), partitions)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>, decoded string" if texts else ""
    return join_back(blocks, resolve_words(ask(blocks, partitions), encode), assemble, schema, partitions)

