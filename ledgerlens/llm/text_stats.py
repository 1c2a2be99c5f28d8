"""Character and word statistics of whole texts, computed in bulk on Arrow buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerlens.llm.words import text_buffer

#: The statistics, in the order of the columns of :func:`text_stats`.
STATS = (
    "words",
    "chars",
    "upper",
    "digits",
    "symbols",
    "marks",
    "bars",
    "stops",
    "lines",
    "repeats",
    "distinct",
    "repeat_lines",
)
_SPACE, _UPPER, _DIGIT, _SYMBOL, _MARK, _BAR, _STOP, _CONTINUED = range(1, 9)


def _kinds() -> np.ndarray:
    kind = np.zeros(256, np.uint8)
    for value, chars in (
        (_SPACE, b" \t\n\x0b\x0c\r"),
        (_UPPER, bytes(range(0x41, 0x5B))),
        (_DIGIT, b"0123456789"),
        (_SYMBOL, b"#*$%&<>"),
        (_MARK, b"!?"),
        (_BAR, b"|"),
        (_STOP, b".,;:"),
        (_CONTINUED, bytes(range(0x80, 0xC0))),
    ):
        kind[list(chars)] = value
    return kind


_KINDS = _kinds()


def _per_text(at: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the ascending positions ``at`` lie in each text."""
    return np.diff(np.searchsorted(at, offsets))


def text_stats(texts: pa.Array, slice_bytes: int = 8 << 20) -> np.ndarray:
    """A row of :data:`STATS` for every text; a null text counts as empty.

    ``repeats`` are words equal to the word before, ``distinct`` a text's
    distinct words, ``repeat_lines`` lines equal to an earlier one of the text.
    """
    data, offsets = text_buffer(texts)
    out, a = [np.zeros((0, len(STATS)))], 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + slice_bytes, "right")) - 1)
        b = min(b, len(texts))
        out.append(_stats(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
        a = b
    return np.concatenate(out)


def _pieces(data: np.ndarray, separator: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of equal pieces between separators, and the index of each text's first piece."""
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = separator[1:] != separator[:-1]
    edge[offsets] = True
    edge[-1] = True
    starts = np.flatnonzero(edge)
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)]
    )
    keep = ~separator[starts[:-1]]
    codes = pieces.filter(pa.array(keep)).dictionary_encode().indices.to_numpy(zero_copy_only=False)
    return codes, np.searchsorted(starts[:-1][keep], offsets)


def _distinct(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pairs = np.unique(text.astype(np.int64) << 32 | codes)
    return np.bincount(pairs >> 32, minlength=len(first) - 1)


def _stats(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n = len(offsets) - 1
    if not len(data):
        return np.zeros((n, len(STATS)))
    kinds = _KINDS[data]
    count = {k: _per_text(np.flatnonzero(kinds == k), offsets) for k in range(1, 9)}
    words, first = _pieces(data, kinds == _SPACE, offsets)
    lines, line_first = _pieces(data, data == 0x0A, offsets)
    same = np.flatnonzero(words[1:] == words[:-1]) + 1
    same = same[~np.isin(same, first)]
    columns = {
        "words": np.diff(first),
        "chars": np.diff(offsets) - count[_CONTINUED] - count[_SPACE],
        "upper": count[_UPPER],
        "digits": count[_DIGIT],
        "symbols": count[_SYMBOL],
        "marks": count[_MARK],
        "bars": count[_BAR],
        "stops": count[_STOP],
        "lines": np.diff(line_first),
        "repeats": _per_text(same, first),
        "distinct": _distinct(words, first),
        "repeat_lines": np.diff(line_first) - _distinct(lines, line_first),
    }
    return np.stack([columns[c] for c in STATS], axis=1).astype(np.float64)
