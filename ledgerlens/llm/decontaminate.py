"""Find benchmark passages inside documents, edited copies included, by shared character q-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.word_table import text_parts
from ledgerlens.llm.words import text_buffer

#: Bytes of a q-gram: one 64-bit word, compared exactly.
Q = 8
#: Items shorter than this, in bytes, are found only as exact copies between word boundaries.
LEAST_BYTES = 24
#: Least and most bytes of a passage: a third of its item within these.
PASSAGE_BYTES = 64, 256
#: Bytes of benchmark text that one pass over the documents carries to its tasks.
PASS_BYTES = 4 << 20
_POSITIONS = 1 << 22


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 0x41) & (data <= 0x5A), data + 32, data).astype(np.uint8)


def _grams(data: np.ndarray) -> np.ndarray:
    return np.ndarray(shape=(max(0, len(data) - Q + 1),), dtype="<u8", buffer=data, strides=(1,))


def _passages(text: np.ndarray) -> list[np.ndarray]:
    """Stretches of a long item, half overlapping, so that a copy of half the item holds one whole."""
    size = min(PASSAGE_BYTES[1], max(PASSAGE_BYTES[0], len(text) // 3))
    if len(text) <= size:
        return []
    return [text[a : a + size] for a in (*range(0, len(text) - size, size // 2), len(text) - size)]


@dataclass(frozen=True)
class Items:
    """Benchmark texts ready for search: their q-grams in order, and where each stands.

    ``texts`` are the long items, then their passages; ``owner`` is the item of
    each. ``short`` has the other items, by their number.
    """

    ids: list
    short: dict[int, np.ndarray]
    texts: list[np.ndarray]
    owner: list[int]
    budget: np.ndarray
    need: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[object, str]], edit_share: float) -> Items:
        lower = [_lower(np.frombuffer(t.encode(), np.uint8)) for _, t in rows]
        short = {i: np.frombuffer(t.tobytes().strip(), np.uint8) for i, t in enumerate(lower) if len(t) < LEAST_BYTES}
        whole = [(i, t) for i, t in enumerate(lower) if i not in short]
        parts = [(i, part) for i, t in whole for part in _passages(t)]
        owner, texts = [i for i, _ in whole + parts], [t for _, t in whole + parts]
        size = np.array([len(t) for t in texts], np.int64)
        # With more edits than this, a copy might share no q-gram at all; a passage's copy keeps about half of them.
        most = (size - Q) // np.where(np.arange(len(size)) < len(whole), Q, 2 * Q)
        budget = np.minimum((edit_share * size).astype(np.int64), most)
        grams = np.concatenate([np.zeros(0, "<u8"), *map(_grams, texts)])
        order = np.argsort(grams, kind="stable")
        item = np.repeat(np.arange(len(texts)), size - Q + 1)[order]
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(n) for n in size - Q + 1)])[order]
        need = size - Q + 1 - budget * Q
        return cls([i for i, _ in rows], {i: t for i, t in short.items() if len(t)}, texts, owner, budget, need, grams[order], item, place)


def _exact(data: np.ndarray, offsets: np.ndarray, short: dict[int, np.ndarray]) -> dict[tuple[int, int], tuple[int, int]]:
    """First byte and end, in its text, of the first exact copy of each short item between word boundaries."""
    if not short or not len(data):
        return {}
    in_word = (data >= 0x80) | np.isin(data, np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789_", np.uint8))
    grams = _grams(np.concatenate([data, np.zeros(Q, np.uint8)]))
    heads = np.unique([_grams(t)[0] for t in short.values() if len(t) >= Q]).astype("<u8")
    starts = np.flatnonzero(np.isin(grams, heads))
    order = starts[np.argsort(grams[starts], kind="stable")]
    sorted_heads, found = grams[order], {}
    for i, item in short.items():
        size = len(item)
        if size < Q:
            value = np.uint64(int.from_bytes(item.tobytes(), "little"))
            at = np.flatnonzero(grams & np.uint64((1 << 8 * size) - 1) == value)
        else:
            own = _grams(item)
            at = order[slice(*(np.searchsorted(sorted_heads, own[0], side) for side in ("left", "right")))]
            at = at[at + size <= len(data)]
            for place in (*range(Q, size - Q, Q), size - Q):
                at = at[grams[at + place] == own[place]]
        at = at[at + size <= len(data)]
        text = np.searchsorted(offsets, at, "right") - 1
        begin, end = offsets[text], offsets[text + 1]
        free = (at == begin) | ~(in_word[at - 1] & in_word[at])
        last = at + size
        free &= (last == end) | ~(in_word[last - 1] & in_word[np.minimum(last, len(data) - 1)])
        free &= last <= end
        for t, a in zip(text[free][::-1].tolist(), (at - begin)[free][::-1].tolist(), strict=True):
            found[t, i] = a, a + size
    return found


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


def _shared(data: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Item and diagonal (text position less item position) of every shared q-gram."""
    maybe = np.zeros(1 << 22, bool)
    maybe[_slot(items.grams)] = True
    grams, found = _grams(data), []
    for a in range(0, len(grams), _POSITIONS):
        part = grams[a : a + _POSITIONS]
        at = np.flatnonzero(maybe[_slot(part)])
        low, high = (np.searchsorted(items.grams, part[at], side) for side in ("left", "right"))
        times = high - low
        entry = np.repeat(high - np.cumsum(times), times) + np.arange(times.sum())
        found.append((items.item[entry], np.repeat(at + a, times) - items.place[entry]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2


def _align(text: np.ndarray, starts: np.ndarray, item: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits between ``item`` and a stretch of text in each band, and the diagonal where it ends.

    A band holds the ``width`` diagonals from its start; leaving it costs more
    than any edit budget. Rows of the table are item positions.
    """
    steps = np.arange(width)
    cost = np.zeros((len(starts), width), np.int64)
    far = np.full((len(starts), 1), 1 << 20)
    for j, char in enumerate(item):
        at = starts[:, None] + steps + j
        inside = (at >= 0) & (at < len(text))
        same = (text[np.clip(at, 0, len(text) - 1)] == char) & inside
        cost = np.minimum(cost + ~same + (~inside << 20), np.hstack([cost[:, 1:], far]) + 1)
        cost = np.minimum.accumulate(cost - steps, axis=1) + steps
    best = cost.argmin(axis=1)
    return cost[np.arange(len(starts)), best], best


def find_items(texts: pa.Array, items: Items) -> list[tuple[int, int, int, int, int]]:
    """(text, item, start, end, edits) for every benchmark item found in a text, at its best place.

    Start and end are code points. A copy with at most the item's budget of
    edits keeps that many q-grams in common with it (the q-gram lemma), all on
    neighbouring diagonals; so bands with fewer are passed over, the rest aligned.
    Where an item isn't found whole, its first passage found counts.
    """
    data, offsets = text_buffer(texts)
    data = _lower(data)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for (t, i), (start, end) in _exact(data, offsets, items.short).items():
        points = np.cumsum((data[offsets[t] : offsets[t] + end] & 0xC0) != 0x80)
        best[t, i] = int(points[start]) - 1, int(points[-1]), 0
    if len(data) < Q:
        return [(t, i, *found) for (t, i), found in sorted(best.items())]
    item, diagonal = _shared(data, items)
    step = items.budget[item] + 1
    band = diagonal // step + len(data)  # above zero also where an item would start before the text
    key = np.concatenate([item << 40 | band, item << 40 | (band - 1)])  # bands of two steps, one step apart
    key, count = np.unique(key, return_counts=True)
    key = key[count >= items.need[key >> 40]]
    for i in np.unique(key >> 40):
        step, size = items.budget[i] + 1, len(items.texts[i])
        starts = ((key[key >> 40 == i] & ((1 << 40) - 1)) - len(data)) * step
        # The text that holds the band's middle; its edges bound the alignment.
        home = np.searchsorted(offsets, np.clip(starts + step + size // 2, 0, len(data) - 1), "right") - 1
        for t in np.unique(home):
            if (int(t), items.owner[i]) in best:
                continue
            own = starts[home == t] - offsets[t]
            text = data[offsets[t] : offsets[t + 1]]
            a = max(0, own.min())
            part = text[a : own.max() + 2 * step + size]
            edits, shift = _align(part, own - a, items.texts[i], 2 * step)
            k = int(edits.argmin())
            if edits[k] <= items.budget[i]:
                end = int(min(len(text), own[k] + shift[k] + size))
                start = max(0, end - size)
                points = np.cumsum((text[:end] & 0xC0) != 0x80)
                best[int(t), items.owner[i]] = (int(points[start]) - 1, int(points[-1]), int(edits[k]))
    return [(t, i, *found) for (t, i), found in sorted(best.items())]


def _passes(benchmark: DataFrame, edit_share: float) -> Iterator[Items]:
    """The benchmark in parts of bounded size."""
    rows, size = [], 0
    for row in benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").toLocalIterator():
        length = len(row.text.encode())
        if rows and size + length > PASS_BYTES:
            yield Items.build(rows, edit_share)
            rows, size = [], 0
        rows.append((row.item_id, row.text))
        size += length
    if rows:
        yield Items.build(rows, edit_share)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, *, edit_share: float = 0.1) -> DataFrame:
    """Benchmark items that stand in documents with at most ``edit_share`` of their length edited.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. Case of ASCII letters is ignored. The documents are scanned once
    for every 4 MB of benchmark text, so the part that travels to tasks stays
    small. Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (code points,
    about) and ``edits``: one row per row of ``docs`` and item found, the best
    place only. Of a long item that isn't there whole, a passage of a third of it
    (64 to 256 bytes) is enough, with at most about one edit in 16 bytes; the row
    then tells the passage's place. Items under 40 bytes count only as exact
    copies between word boundaries. Null texts hold nothing; null and blank items
    are never found; an empty benchmark gives no rows.
    """
    doc_id, item_id = (d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {doc_id}, item_id {item_id}, start long, end long, edits long"

    def scan(items: Items) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_parts(batches):
                found = find_items(batch.column("text"), items)
                text, item, *rest = zip(*found, strict=True) if found else ((),) * 5
                columns = [
                    batch.column("doc_id").take(pa.array(text, pa.int64())),
                    pa.array([items.ids[i] for i in item], pa.string() if item_id == "string" else pa.int64()),
                    *(pa.array(c, pa.int64()) for c in rest),
                ]
                yield pa.record_batch(columns, names=["doc_id", "item_id", "start", "end", "edits"])

        return docs.select("doc_id", "text").mapInArrow(find, schema)

    found = [scan(items) for items in _passes(benchmark, edit_share)]
    empty = docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionAll, found) if found else empty


def without_benchmark(docs: DataFrame, benchmark: DataFrame, *, edit_share: float = 0.1) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, by the rule of :func:`benchmark_matches`."""

    def keep(items: Items) -> object:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_parts(batches):
                mask = np.ones(batch.num_rows, bool)
                mask[[t for t, *_ in find_items(batch.column("text"), items)]] = False
                yield batch.filter(pa.array(mask))

        return clean

    for items in _passes(benchmark, edit_share):
        docs = docs.mapInArrow(keep(items), docs.schema)
    return docs
