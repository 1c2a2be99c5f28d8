"""Cut texts into tokenizer-safe words, in bulk, on Arrow buffers.

A word here is a piece of text such that a byte-pair tokenizer gives the whole
text's ids as the ids of its pieces, one after the other. Pieces start at a
white space that follows a visible character, and where ASCII letters, digits
and punctuation meet. No cut falls beside an apostrophe (contractions), beside
characters outside Latin letters (combining marks, other scripts' spaces), or
inside a special token's string. Pieces cover the text without gaps.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words handed to the tokenizer in one call: bounds the memory its results take.
WORDS_A_CALL = 8192
#: Words whose ids an encoder remembers, give or take those of one part.
KNOWN_WORDS = 1 << 19

_SPACE = b" \t\n\r\x0b\x0c"


def _cut_table() -> np.ndarray:
    """For (byte before, byte at): 1 cut, 2 cut if the byte before ends a Latin letter, else 0."""
    kind = np.zeros(256, np.uint8)
    kind[list(_SPACE)] = 1
    kind[0x21:0x7F] = 4
    kind[0x30:0x3A] = 3
    kind[0x41:0x5B] = kind[0x61:0x7B] = 2
    kind[ord("'")] = 5
    before, at = kind[:, None], kind[None, :]
    visible = np.isin(before, (2, 3, 4))
    table = ((at == 1) & (before >= 2)) | (visible & np.isin(at, (2, 3, 4)) & (before != at))
    table = table.astype(np.uint8)
    table[0x80:0xC0] = np.isin(kind, (1, 3, 4)) * 2
    return table.ravel()


_CUTS = _cut_table()


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its n + 1 offsets; a null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    data = data[offsets[0] : offsets[-1]] if len(offsets) else data
    return data, offsets - (offsets[0] if len(offsets) else 0)


def cut_words(texts: pa.Array, special: tuple[str, ...] = ()) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, in order, and for each text the index of its first word.

    ``special`` are strings the tokenizer treats as one token; they stay whole.
    The index array has one more entry than there are texts.
    """
    data, offsets = text_buffer(texts)
    if not len(data):
        return pa.array([], pa.large_binary()), np.zeros(len(texts) + 1, np.int64)
    cut = np.zeros(len(data) + 1, bool)
    step = 1 << 22
    for a in range(1, len(data), step):
        b = min(len(data), a + step)
        pair = data[a - 1 : b - 1].astype(np.uint16) << 8 | data[a:b]
        found = _CUTS[pair]
        cut[a:b] = found == 1
        latin = np.flatnonzero(found == 2) + a
        latin = latin[latin >= 2]
        lead, last = data[latin - 2], data[latin - 1]
        cut[latin] = (lead >= 0xC3) & (lead <= 0xCA) & ~((lead == 0xC3) & ((last == 0x97) | (last == 0xB7)))
    if special:
        for m in re.finditer(b"|".join(re.escape(s.encode()) for s in special), data):
            cut[m.start() + 1 : m.end()] = False
    cut[offsets] = True
    cut[len(data)] = True
    starts = np.flatnonzero(cut)
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)]
    )
    return words, np.searchsorted(starts, offsets)


def _space_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Words between white space in UTF-8 bytes, and the index of each text's first word."""
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = space[1:] != space[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge)
    word = ~space[starts[:-1]] if len(data) else np.zeros(0, bool)
    first = np.searchsorted(starts[:-1][word], offsets)
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)]
    )
    return (pieces.filter(pa.array(word)) if len(data) else pa.array([], pa.large_binary())), first


def space_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between white space, as they stand, and the index of each text's first word (and the end)."""
    return _space_words(*text_buffer(texts))


def lower_words(texts: pa.Array, end: bytes | None = None) -> tuple[pa.Array, np.ndarray]:
    """Words between white space, ASCII letters in lower case, and each text's first word's index.

    With ``end``, that word follows every text's own.
    """
    data, offsets = text_buffer(texts)
    words, first = _space_words(np.where((data >= 0x41) & (data <= 0x5A), data + 32, data).astype(np.uint8), offsets)
    if end is not None:
        order = np.insert(np.arange(len(words)), first[1:], len(words))
        words = pa.concat_arrays([words, pa.array([end], pa.large_binary())]).take(pa.array(order))
        first = first + np.arange(len(first))
    return words, first


def load_tokenizer(path: str):
    """A tokenizer from its JSON file, without truncation or padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def special_strings(tokenizer) -> tuple[str, ...]:
    """The strings that the tokenizer turns into one special token wherever they stand."""
    return tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())


def _plain_form(tokenizer) -> tuple[str, bool] | None:
    """How the tokenizer hands " Word" to its model: what stands for the space, and whether it lowers case.

    None if it does anything else, so that every word must take the long way.
    """
    text = tokenizer.normalizer.normalize_str(" aB") if tokenizer.normalizer else " aB"
    pieces = [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else []
    if len(pieces) != 1 or pieces[0][-2:] not in ("aB", "ab"):
        return None
    return pieces[0][:-2], pieces[0][-2:] == "ab"


def encode_distinct(tokenizer, words: pa.Array) -> pa.Array:
    """The token ids of every word, as a list array in the order of ``words``.

    Words of ASCII letters, most of any text, go straight to the tokenizer's
    merge model; the rest pass its normaliser and splitter too.
    """
    plain, model = _plain_form(tokenizer), tokenizer.model
    lengths, ids = [np.zeros(1, np.int64)], []
    for a in range(0, len(words), WORDS_A_CALL):
        texts = words.slice(a, WORDS_A_CALL).cast(pa.large_string()).to_pylist()
        found: list = [None] * len(texts)
        rest = []
        for i, text in enumerate(texts):
            core = text[1:] if text[0] == " " else text
            if plain and core.isascii() and core.isalpha():
                core = core.lower() if plain[1] else core
                found[i] = [t.id for t in model.tokenize(plain[0] + core if text[0] == " " else core)]
            else:
                rest.append(i)
        encoded = tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)
        for i, e in zip(rest, encoded, strict=True):
            found[i] = e.ids
        lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter((i for x in found for i in x), np.int32, int(lengths[-1].sum())))
    offsets = np.cumsum(np.concatenate(lengths))
    flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
    return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32()))


def join_ids(codes: np.ndarray, first: np.ndarray, word_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Put word ids back by position: all texts' ids end to end, and n + 1 text offsets.

    ``codes`` names each position's entry of ``word_ids``; ``first`` is the
    index of each text's first position.
    """
    sizes = np.diff(word_ids.offsets.to_numpy())[codes]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return word_ids.take(pa.array(codes)).flatten().to_numpy(zero_copy_only=False), ends[first]


class TextEncoder:
    """Token ids of whole texts, each distinct word encoded once for as long as it is remembered.

    Hand it texts in parts of bounded size: its memory grows with a part's text.
    """

    def __init__(self, tokenizer, special: tuple[str, ...] = ()) -> None:
        self._tokenizer, self._special = tokenizer, special
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = encode_distinct(self._tokenizer, self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and n + 1 text offsets."""
        words, first = cut_words(texts, self._special)
        coded = words.dictionary_encode()
        if len(self._words) > KNOWN_WORDS:
            self._forget()
        known = pc.index_in(coded.dictionary, value_set=self._words)
        unknown = known.is_null()
        new = coded.dictionary.filter(unknown)
        place = known.fill_null(0).to_numpy().copy()
        place[unknown.to_numpy(zero_copy_only=False)] = len(self._words) + np.arange(len(new))
        self._words = pa.concat_arrays([self._words, new])
        self._ids = pa.concat_arrays([self._ids, encode_distinct(self._tokenizer, new)])
        return join_ids(place[coded.indices.to_numpy()], first, self._ids)
