"""Tokenised documents as Parquet: id lists for training, beside small columns for finding documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.word_table import BLOCK_BYTES, shuffle_partitions, text_slices
from ledgerlens.llm.words import TextEncoder, load_tokenizer, special_strings


def write_token_table(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_rows: int = 500,
) -> None:
    """Write every whole text's ids to the new folder ``path``, in ascending ``doc_id`` order.

    Part files follow each other in that order (nulls first, equal ids by
    text), and so do the rows in them. Each row has ``part``, ``doc_id``,
    ``part_start`` (ids of the part before it), ``n_tokens`` and ``ids``, which
    end with ``end_id``; null and empty texts have just that.

    ``encoding`` is ``dictionary`` (bit-packed numbers of the ids in use) or
    ``delta`` for the id lists; the other columns, which ascend, are delta
    encoded. Small row groups and pages with their indexes let a reader fetch
    the metadata alone, or the ids of a few documents.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"encoding must be dictionary or delta, not {encoding!r}")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        encoder = TextEncoder(tokenizer, special_strings(tokenizer))
        part, start = TaskContext.get().partitionId(), 0
        for batch in (part for whole in batches for part in text_slices(whole, BLOCK_BYTES)):
            ids, edges = encoder.encode(batch.column("text"))
            ids = np.insert(ids.astype(np.int32), edges[1:], end_id)
            edges = edges + np.arange(len(edges))
            columns = {
                "part": pa.array(np.full(batch.num_rows, part, np.int32)),
                "doc_id": batch.column("doc_id"),
                "part_start": pa.array(start + edges[:-1]),
                "n_tokens": pa.array(np.diff(edges)),
                "ids": pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids)),
            }
            start += int(edges[-1])
            yield pa.record_batch(list(columns.values()), names=list(columns))

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange(shuffle_partitions(docs), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, f"part int, doc_id {doc_id}, part_start long, n_tokens long, ids array<int>")
    )
    (
        ordered.write.option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#ids.list.element", str(encoding == "dictionary").lower())
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", page_rows)
        .parquet(path)
    )


def document_offsets(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``n_tokens`` of a written token table.

    Reads only the small columns. The running total goes over the parts, one
    row each; inside a part the rows carry it.
    """
    rows = spark.read.parquet(path).select("part", "doc_id", "part_start", "n_tokens")
    return _with_start(rows, spark, path).select("doc_id", "start", "n_tokens")


def _with_start(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return rows.join(parts, "part").withColumn("start", F.col("base") + F.col("part_start"))


def id_checksums(spark: SparkSession, path: str) -> DataFrame:
    """:func:`document_offsets` with ``ids_crc32``, the checksum of the ids as 32-bit little-endian integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            edges, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            rest = [batch.column(c) for c in ("part", "doc_id", "part_start", "n_tokens")]
            yield pa.record_batch(
                [*rest, pa.array(sums, pa.int64())], names=["part", "doc_id", "part_start", "n_tokens", "ids_crc32"]
            )

    rows = spark.read.parquet(path)
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    rows = rows.mapInArrow(checksum, f"part int, doc_id {doc_id}, part_start long, n_tokens long, ids_crc32 long")
    return _with_start(rows, spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
