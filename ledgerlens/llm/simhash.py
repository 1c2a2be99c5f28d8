"""Link near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import stored
from ledgerlens.llm.word_table import text_parts
from ledgerlens.llm.words import lower_words

BITS = 64
#: Fingerprints that one comparison of all with all may hold; larger buckets are split.
BUCKET = 4096
#: Fingerprints from which the bits' grouping and the thresholds are planned; results don't depend on it.
PLAN_ROWS = 20_000
#: Cost of comparing two fingerprints, in rows written for a probe.
COMPARISON = 0.002
_POSITIONS = 250_000


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """A 64-bit fingerprint for every text: the bits set in over half of its shingles' hashes.

    Shingles are ``shingle`` words in a row, lower-cased (A to Z) and joined by
    spaces; a shorter text is one shingle, a text without words gives zero.
    """
    from xxhash import xxh64_intdigest

    words, first = lower_words(texts)
    out = np.zeros(len(texts), np.uint64)
    if not len(words):
        return out
    size = np.diff(np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1])
    start = np.concatenate([[0], np.cumsum(size + 1)])
    spaced = np.full(start[-1], 0x20, np.uint8)
    inside = np.ones(start[-1], bool)
    inside[start[1:] - 1] = False
    spaced[inside] = np.frombuffer(words.buffers()[2], np.uint8)[: size.sum()]
    text, shingles = spaced.tobytes(), np.maximum(np.diff(first) - shingle + 1, np.diff(first) > 0)
    a = 0
    while a < len(texts):
        edges = np.cumsum(shingles[a:])
        b = a + max(1, int(np.searchsorted(edges, _POSITIONS, "right")))
        full = np.flatnonzero(shingles[a:b]) + a
        if len(full):
            counts = shingles[full]
            begin = np.concatenate([[0], np.cumsum(counts)[:-1]])
            low = np.repeat(first[full] - begin, counts) + np.arange(counts.sum())
            high = np.minimum(low + shingle, np.repeat(first[full + 1], counts))
            pairs = zip(start[low].tolist(), (start[high] - 1).tolist(), strict=True)
            hashes = np.fromiter((xxh64_intdigest(text[i:j], 42) for i, j in pairs), np.uint64, len(low))
            bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones = np.add.reduceat(bits, begin, axis=0, dtype=np.int32)
            out[full] = np.packbits(2 * ones > counts[:, None], axis=1, bitorder="little").view("<u8").ravel()
        a = b
    return out


@dataclass(frozen=True)
class Plan:
    """Groups of fingerprint bits, and how many bits may differ in each."""

    parts: tuple[tuple[int, ...], ...]
    thresholds: tuple[int, ...]


def _value(prints: np.ndarray, bits: tuple[int, ...]) -> np.ndarray:
    return prints & np.uint64(sum(1 << b for b in bits))


def _flips(bits: tuple[int, ...], threshold: int) -> list[np.uint64]:
    """Every change of up to ``threshold`` of the bits."""
    return [np.uint64(sum(1 << b for b in c)) for n in range(threshold + 1) for c in combinations(bits, n)]


def plan_search(sample: np.ndarray, distance: int, groups: int, scale: float = 1.0) -> Plan:
    """Group correlated bits, then share out thresholds so that few candidates arise.

    By the general pigeonhole principle two fingerprints within ``distance``
    agree, up to the threshold, in at least one group if the thresholds add up
    to ``distance - groups + 1``; -1 leaves a group out. Candidates of each
    group and threshold are counted on the sample, and dynamic programming
    picks the cheapest thresholds. A probe costs a row, a candidate a
    comparison; ``scale``, all fingerprints over the sample's, weighs the two,
    since pairs grow with its square.
    """
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(axis=0) if len(bits) else 0
    spread = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    alike = np.abs(bits.T @ bits) / np.outer(spread, spread)
    free, parts = set(range(BITS)), []
    for g in range(groups):
        size = len(free) // (groups - g)
        part = [min(free)]
        while len(part) < size:
            part.append(max(sorted(free - set(part)), key=lambda b: alike[b, part].sum()))
        free -= set(part)
        parts.append(tuple(sorted(part)))

    def candidates(part: tuple[int, ...], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        values, counts = np.unique(_value(sample, part), return_counts=True)
        total = 0.0
        for flip in _flips(part, threshold):
            at = np.minimum(np.searchsorted(values, values ^ flip), len(values) - 1)
            total += (counts * np.where(values[at] == values ^ flip, counts[at], 0)).sum() if len(values) else 0
        return total * scale * COMPARISON + len(sample) * len(_flips(part, threshold))

    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
    for part in parts:
        costs = {t: candidates(part, t) for t in range(-1, min(distance, 2) + 1)}
        reached: dict[int, tuple[float, tuple[int, ...]]] = {}
        for total, (cost, chosen) in best.items():
            for t, more in costs.items():
                if total + t not in reached or cost + more < reached[total + t][0]:
                    reached[total + t] = cost + more, (*chosen, t)
        best = reached
    return Plan(tuple(parts), best[distance - groups + 1][1])


def _probes(prints: np.ndarray, nodes: np.ndarray, plan: Plan) -> pa.RecordBatch:
    """Every fingerprint under each bucket it may meet a partner in."""
    rows = []
    for g, (part, threshold) in enumerate(zip(plan.parts, plan.thresholds, strict=True)):
        for flip in _flips(part, threshold) if threshold >= 0 else ():
            rows.append((np.full(len(prints), g), _value(prints, part) ^ flip, prints, nodes, np.full(len(prints), flip == 0)))
    path, key, prints, nodes, home = (np.concatenate(c) for c in zip(*rows, strict=True))
    columns = [path.astype(np.int64), key.view(np.int64), prints.view(np.int64), nodes, home]
    return pa.record_batch([pa.array(c) for c in columns], names=["path", "key", "print", "node", "home"])


def _fixed(path: int, plan: Plan, distance: int) -> tuple[int, ...]:
    """The bits that a bucket's path has settled: a group of the plan, then parts of the rest."""
    fixed = plan.parts[path % 16]
    while path := path // 16:
        free = [b for b in range(BITS) if b not in fixed]
        fixed = (*fixed, *free[path % 16 - 1 :: distance + 1])
    return fixed


def _split(batch: pa.RecordBatch, plan: Plan, distance: int) -> Iterator[pa.RecordBatch]:
    """Deal large buckets out again: partners also agree in one of ``distance + 1`` parts of the free bits."""
    paths, prints = batch.column("path").to_numpy(), batch.column("print").to_numpy().view(np.uint64)
    for path in np.unique(paths):
        at = np.flatnonzero(paths == path)
        depth = 1
        while 16**depth <= path:
            depth += 1
        settled = set(_fixed(int(path), plan, distance))
        for j in range(distance + 1):
            deeper = int(path) + (j + 1) * 16**depth
            more = tuple(b for b in _fixed(deeper, plan, distance) if b not in settled)
            rows = batch.take(pa.array(at))
            key = rows.column("key").to_numpy().view(np.uint64) | _value(prints[at], more)
            columns = [pa.array(np.full(len(at), deeper)), pa.array(key.view(np.int64)), *rows.columns[2:]]
            yield pa.record_batch(columns, names=batch.schema.names)


def _links(prints: np.ndarray, nodes: np.ndarray, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a bucket which chains of close ones join."""
    order = np.lexsort((nodes, ~home))
    prints, nodes, n = prints[order], nodes[order], int(home.sum())
    if n == 0 or len(prints) < 2:
        return nodes[:0], nodes[:0]
    close = np.bitwise_count(prints[:n, None] ^ prints[None, :]) <= distance
    label, before = np.arange(len(prints)), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.where(close, label[None, :], len(prints)).min(axis=1)
        np.minimum.at(label, label[:n], least)
        label[:n] = np.minimum(label[:n], least)
        label = np.minimum(label, np.where(close, label[:n, None], len(prints)).min(axis=0))
        label = label[label]
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return nodes[linked], nodes[label[linked]]


def _fingerprinted(docs: DataFrame, shingle: int) -> DataFrame:
    """The rows of ``docs`` with the fingerprint of ``text`` in place of it, as the column ``print``."""
    rest = [f for f in docs.schema if f.name != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            prints = fingerprints(batch.column("text"), shingle).view(np.int64)
            yield pa.record_batch([*(batch.column(f.name) for f in rest), pa.array(prints)], names=[*(f.name for f in rest), "print"])

    return docs.mapInArrow(measure, StructType([*rest, StructField("print", LongType())]))


def _components(docs: DataFrame, shingle: int, distance: int, groups: int) -> DataFrame:
    """``doc_id`` and ``print`` of every document, with a fingerprint that names its component, ``root``."""
    measured = stored(_fingerprinted(docs.select("doc_id", "text"), shingle), "fingerprints")
    nodes = stored(measured.select("print", F.col("print").alias("node")).distinct(), "nodes")
    sample = nodes.orderBy(F.xxhash64("print")).limit(PLAN_ROWS).select("print").toPandas()["print"]
    scale = nodes.count() / max(1, len(sample))
    plan = plan_search(sample.to_numpy(np.int64).view(np.uint64), distance, groups, scale)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _probes(batch.column("print").to_numpy().view(np.uint64), batch.column("node").to_numpy(), plan)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _split(batch, plan, distance)

    def link(rows: pa.Table) -> pa.Table:
        prints = rows["print"].to_numpy().view(np.uint64)
        a, b = _links(prints, rows["node"].to_numpy(), rows["home"].to_numpy(), distance)
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    schema, links = "path long, key long, print long, node long, home boolean", None
    rows = nodes.mapInArrow(probe, schema)
    while True:
        rows = stored(rows, "candidates")
        # A bucket matters only if two fingerprints meet in it, one of them at home.
        sizes = rows.groupBy("path", "key").agg(F.count("*").alias("n"), F.max("home").alias("lived"))
        sizes = stored(sizes.where("n > 1 AND lived"), "buckets")
        fitting = rows.join(sizes.where(F.col("n") <= BUCKET), ["path", "key"], "left_semi")
        found = fitting.groupBy("path", "key").applyInArrow(link, "a long, b long")
        links = found if links is None else links.union(found)
        large = sizes.where(F.col("n") > BUCKET)
        if large.isEmpty():
            break
        rows = rows.join(large, ["path", "key"], "left_semi").select(rows.columns).mapInArrow(split, schema)
    linked = connected_components(links).withColumnRenamed("a", "print")
    return measured.join(linked, "print", "left").select("doc_id", "print", F.coalesce("component", "print").alias("root"))


def near_duplicates(docs: DataFrame, *, shingle: int = 3, distance: int = 3, groups: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Documents link when their fingerprints differ in at most ``distance`` bits;
    a component holds all that chains of links join. Equal fingerprints are one
    node from the start, however many documents share them. Buckets of
    candidates that grow large are dealt out again by further bits, so none has
    to be compared whole, and no link is lost.

    Returns for each row of ``docs`` (``doc_id`` of any type that sorts,
    ``text``): ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` of the component, null if no
    member has one. Null and empty texts have fingerprint zero and link like
    any other.
    """
    members = stored(_components(docs, shingle, distance, groups), "members")
    smallest = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    hexed = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return members.join(smallest, "root").select("doc_id", hexed, "component_id")


def one_of_each_group(docs: DataFrame, *, shingle: int = 3, distance: int = 3, groups: int = 4) -> DataFrame:
    """One row of each component of near-duplicates, all columns: the one with the smallest ``doc_id``.

    Rows that share a ``doc_id`` but not their component are different
    documents, and each counts for its own. Rows without ``doc_id`` all stay.
    """
    members = stored(_components(docs, shingle, distance, groups), "members")
    named = members.where("doc_id IS NOT NULL")
    first = named.groupBy("root").agg(F.min(F.struct("doc_id", "print")).alias("first")).select("first.*")
    repeated = named.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    # Most ids name one row, which goes by its id alone; the texts of the others are measured again.
    dropped = named.join(first, "doc_id", "left_anti").select("doc_id").union(repeated).distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    again = docs.join(repeated, "doc_id", "left_semi").select(F.col("doc_id"), "text", F.struct("*").alias("row"))
    again = _fingerprinted(again, shingle).join(first, ["doc_id", "print"]).groupBy("doc_id", "print")
    return kept.union(again.agg(F.first("row").alias("row")).select("row.*"))
