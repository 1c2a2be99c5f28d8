"""Context-tree weighting of bytes: how many bits a text costs under a model of the corpus.

Every byte is eight yes-or-no decisions. For each decision and each context of
up to :data:`DEPTH` bytes before it, a node counts how often either answer
followed; its Krichevsky-Trofimov estimate turns counts into a probability. A
node's weighted probability is the mean of its own estimate and the product of
its children's, so the mix over all depths follows from the counts alone.

A text is its words with a gap between them. Contexts run over the gaps into the
words before, so a text's cost depends on the order of its words. The last two
bytes that a context sees, beyond all others, are the text's *sign*: the ending
that most of its words have, which tells languages and kinds of text apart.

A byte in its context is one integer, the *gram*: the byte itself lowest, then
the bytes before it, nearest first, then the sign. Grams that share their two nearest context
bytes form a *limb* of the tree, which one task can weigh by itself. Only the
two depths above the limbs need sums over the corpus; those nodes number
65,536 at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes before a byte that its context sees.
DEPTH = 5
#: Bytes of the text's sign, seen last of all.
SIGN = 2
#: Context bytes of the tree's nodes below the trunk, deepest first.
LEVELS = (DEPTH + SIGN, *range(DEPTH, 1, -1))
#: Stands between words, and before a text's first.
GAP = 0x20
#: A text's last word: this byte alone.
END = b"\n"
#: Grams whose nodes a task holds at once.
GRAMS_AT_ONCE = 1 << 17
_LN2 = np.log(2)


def text_grams(words: pa.Array, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grams of all texts, end to end, and the index of each text's first one.

    ``first`` is the index of each text's first word; the last word of each is :data:`END`.
    """
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    edges, gap = offsets - offsets[0], np.ones(len(words), bool)
    gap[first[1:] - 1] = False
    symbol = np.insert(np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], edges[1:][gap], GAP)
    start = edges[first] + first - np.arange(len(first))
    gram = symbol.astype(np.uint64)
    for d in range(1, DEPTH + 1):
        gram[d:] |= symbol[:-d].astype(np.uint64) << np.uint64(8 * d)
    for place in range(DEPTH):  # nothing is seen of the text before
        at = start[:-1] + place
        at = at[at < start[1:]]
        gram[at] = gram[at] & _context_mask(place) | np.uint64(GAP << 8 * (place + 1))
    gram |= np.repeat(text_signs(words, first).astype(np.uint64) << np.uint64(8 * (DEPTH + 1)), np.diff(start))
    return gram, start


def text_signs(words: pa.Array, first: np.ndarray) -> np.ndarray:
    """Each text's commonest two last bytes of a word, as a number; ties to the largest, no words give 0.

    ``first`` is the index of each text's first word; the last word of each is :data:`END` and doesn't count.
    """
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data, signs = np.frombuffer(words.buffers()[2], np.uint8), np.zeros(len(first) - 1, np.uint16)
    counted = np.ones(len(words), bool)
    counted[first[1:] - 1] = False
    last, size = offsets[1:][counted] - 1, np.diff(offsets)[counted]
    ending = data[last].astype(np.int64) << 8 | np.where(size > 1, data[last - 1], 0)
    text = np.repeat(np.arange(len(signs)), np.diff(first) - 1)
    key, times = np.unique(text << 16 | ending, return_counts=True)
    order = np.lexsort((key, times, key >> 16))
    signs[key[order] >> 16] = key[order] & 0xFFFF  # the last of a text's endings stays
    return signs


def _context_mask(depth: int) -> np.uint64:
    """The bits of a gram that a node of this depth sees."""
    return np.uint64((1 << 8 * (depth + 1)) - 1)


def limb(grams: np.ndarray) -> np.ndarray:
    """The two nearest context bytes."""
    return (grams >> np.uint64(8)) & np.uint64(0xFFFF)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.zeros_like(x)
    for _ in range(6):
        small = x < 7
        shift = shift - np.where(small, np.log(x), 0)
        x = np.where(small, x + 1, x)
    return shift + (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a node's answers under the Krichevsky-Trofimov estimate."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _decision(grams: np.ndarray, bit: int, depth: int) -> np.ndarray:
    """The node of a byte's decision number ``bit`` in the context of ``depth`` bytes."""
    context = (grams & _context_mask(depth)) >> np.uint64(8)
    asked = (grams & np.uint64(0xFF)) >> np.uint64(8 - bit) | np.uint64(1 << bit)
    return context << np.uint64(8) | asked


def _answer(grams: np.ndarray, bit: int) -> np.ndarray:
    return ((grams >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)


def mix(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted log probability of nodes, and the weight that their own estimate has in it."""
    weighted = np.logaddexp(own, below) - _LN2
    return weighted, np.exp(own - _LN2 - weighted)


def limb_runs(grams: np.ndarray) -> Iterator[np.ndarray]:
    """Places of the grams of whole limbs, about :data:`GRAMS_AT_ONCE` at a time unless one limb has more."""
    limbs = limb(grams)
    order = np.argsort(limbs, kind="stable")
    edges = np.append(np.flatnonzero(np.diff(limbs[order], prepend=-1)), len(grams)) if len(grams) else np.zeros(1, np.int64)
    a = 0
    while a < len(edges) - 1:
        b = max(a + 1, int(np.searchsorted(edges, edges[a] + GRAMS_AT_ONCE, "right")) - 1)
        yield order[edges[a] : edges[b]]
        a = b


class Limbs:
    """The nodes of all :data:`LEVELS` over distinct grams with their learned counts, which may be zero."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.grams, counts = grams, counts.astype(np.float64)
        self.levels: list[tuple[np.ndarray, ...]] = []
        place, below = np.arange(len(grams)), None
        for depth in LEVELS:
            # Grams that look alike at this depth are one from here on.
            grams, alike = np.unique(grams & _context_mask(depth), return_inverse=True)
            counts, place = np.bincount(alike, counts, len(grams)), alike[place]
            nodes = np.concatenate([_decision(grams, bit, depth) for bit in range(8)])
            ones = np.concatenate([_answer(grams, bit) for bit in range(8)])
            nodes, index = np.unique(nodes, return_inverse=True)
            times = np.tile(counts, 8)
            total = np.bincount(index, times, len(nodes))
            one = np.bincount(index, times * ones, len(nodes))
            own = np.where(total > 0, log_estimate(total - one, one), 0)
            if below is None:
                weighted, weight = own, np.ones(len(nodes))
            else:
                parent = np.searchsorted(nodes, below[0] & _context_mask(depth))
                weighted, weight = mix(own, np.bincount(parent, below[1], len(nodes)))
            estimate = np.where(total > 0, (one + 0.5) / (total + 1), np.nan)
            self.levels.append((place, index.reshape(8, -1), estimate, weight))
            below = nodes, weighted
        self.nodes, self.sums = nodes, (total - one, one, weighted)

    def roots(self) -> tuple[np.ndarray, ...]:
        """What the depths above need: node of depth 1, answers, and weighted log probability, summed."""
        nodes, index = np.unique(self.nodes & np.uint64(0xFFFF), return_inverse=True)
        return nodes.astype(np.int64), *(np.bincount(index, x, len(nodes)) for x in self.sums)

    def log_probability(self, trunk: np.ndarray) -> np.ndarray:
        """Log probability of each gram's byte in its context.

        ``trunk`` is what :func:`trunk` returns. A context that was never
        learned is left out of the mix: the deepest known one takes its weight.
        """
        out = np.zeros(len(self.grams))
        for bit in range(8):
            p = np.full(len(self.grams), np.nan)
            mixes = [(estimate, weight, index[bit][place]) for place, index, estimate, weight in self.levels]
            mixes += [(*trunk[depth], _decision(self.grams, bit, depth).astype(np.int64)) for depth in (1, 0)]
            for estimate, weight, at in mixes:
                e, w = estimate[at], weight[at]
                p = np.where(np.isnan(e), p, np.where(np.isnan(p), e, w * e + (1 - w) * p))
            p = np.where(np.isnan(p), 0.5, p)
            out += np.log(np.where(_answer(self.grams, bit), p, 1 - p))
        return out


def trunk(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> dict[int, np.ndarray]:
    """Estimates and weights of the nodes of depths 1 and 0, from the limbs' summed :meth:`Limbs.roots`.

    For each depth an array of two rows, indexed by node; not a number where nothing was learned.
    """
    out = {}
    for depth, size in ((1, 1 << 16), (0, 1 << 8)):
        at = nodes & (size - 1)
        zeros, ones, below = (np.bincount(at, x, size) for x in (zeros, ones, below))
        weighted, weight = mix(log_estimate(zeros, ones), below)
        known = zeros + ones > 0
        out[depth] = np.where(known, np.stack([(ones + 0.5) / (zeros + ones + 1), weight]), np.nan)
        nodes, below = np.arange(size), np.where(known, weighted, 0)
    return out
