"""Tokens lined up word by word against whole texts encoded by the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerlens.llm.perfect_hash import PerfectHash
from ledgerlens.llm.token_alignment import Tokenizers, align_documents, spaced_words

#: Made-up texts: odd white space, special tokens' strings, a mark that the piece tokenizer reads as a space.
TEXTS = [None, "", " ", "  ", "x ", "x  ", "\n a\n  b <|endoftext|> <s> </s>", "a▁b", "é  　 ü x  y", "日本 語 <0x41>"]
TEXTS += ["\x00 a", "ﬁ ① ½", "a\r\n b\tc d' s 's 'll 12,3 4", "the same text", "the same text", "river banks " * 2000]
SCHEMA = "doc_id long, text string, n_a string, pair long"


def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def lined_up(tokenizers, text):
    """Ids of both tokenizers with their groups and links, or None."""
    if not text:
        return None
    first = tokenizers.bytes.encode(f" {text}", add_special_tokens=False).ids
    second = tokenizers.pieces.encode(text)
    ends = []
    for ids, tokens in ((first, tokenizers.byte_tokens), (second, tokenizers.piece_tokens)):
        spelled = [tokens[i].as_py() for i in ids]
        if b"".join(spelled) != f" {text}".encode():
            return None
        ends.append(np.cumsum([len(s) for s in spelled]).tolist())
    groups, links, a, b = [], [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append(",".join(map(str, first[a:i])) + "|" + ",".join(map(str, second[b:j])))
        links.append((first[i - 1], second[j - 1]))
        a, b = i, j
    return len(first), len(second), groups, links


def test_alignment_equals_whole_texts(spark):
    tokenizers = Tokenizers(*paths())
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], SCHEMA).repartition(20)
    found = {r.doc_id: tuple(r)[1:] for r in align_documents(docs, *paths()).collect()}
    expected = [lined_up(tokenizers, t) for t in TEXTS]
    counts = Counter(pair for e in expected if e for pair in e[3])
    for i, e in enumerate(expected):
        if e is None:
            assert found[i] == (0, 0, 0, 0, 0, 0, ""), TEXTS[i]
            continue
        n_a, n_b, groups, links = e
        best = sum(counts[p] == max(n for q, n in counts.items() if q[1] == p[1]) for p in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        assert found[i] == (n_a, n_b, len(groups), len(links), best, sum(counts[p] for p in links), digest), TEXTS[i]
    assert len(found) == len(TEXTS)


def test_no_documents(spark):
    assert align_documents(spark.createDataFrame([], SCHEMA), *paths()).count() == 0


def test_perfect_hash_has_no_gaps_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 48, 20_000))
    numbers = PerfectHash(keys[::2])
    assert sorted(numbers.find(keys[::2])) == list(range(len(keys[::2])))
    assert set(numbers.find(keys[1::2])) == {-1}
    assert len(PerfectHash(keys[:0]).find(keys[:3])) == 3


def test_words_of_part_of_a_batch():
    texts = pa.array(["é" * 9 + f" x{i}" for i in range(50)] + ["", None, "y"])
    words, first = spaced_words(texts.slice(40))
    assert [w.as_py().decode() for w in words][-3:] == [" x49", " ", " y"]
    assert np.diff(first).tolist()[-3:] == [1, 0, 1]
