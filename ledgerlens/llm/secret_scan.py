"""Find credentials in texts: sure patterns alone, doubtful ones when their parts stand together."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds that count by themselves, in the order that breaks ties between spans.
SURE = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
#: Kinds that count only beside a complementary part.
WEAK = {
    "login": re.compile(r"""(?:user|username|login|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.A | re.I),
    "opaque": re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{24,}=*"),
    "endpoint": re.compile(r"""https?://[^\s"'<>]+|(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?::\d+)?(?![\d.])"""),
}
#: An opaque part has digits and small letters, wherever they stand in it.
_DIGIT, _SMALL = re.compile("[0-9]"), re.compile("[a-z]")
#: A URL with a name and password before its host is a whole credential.
_LOGIN_URL = re.compile(r"https?://[^\s/?#@:]*:[^\s/?#@]+@")
KINDS = (*SURE, *WEAK)
#: What each kind contributes to a credential, and the parts that complete it.
_PART = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "name", "login": "name", "endpoint": "place"}
_COMPLETED_BY = {"secret": ("name", "place"), "name": ("secret",), "place": ("secret",)}
#: Code points between two parts of one credential, at most; they also share a paragraph.
SCOPE = 160

Span = tuple[int, int, str]


def sure_spans(text: str) -> list[Span]:
    """Start, end and kind of every sure match, leftmost and without overlaps in its kind."""
    found = [(*m.span(), "assign") for m in SURE["assign"].finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(*m.span(), "access") for m in SURE["access"].finditer(text) if m.end() - m.start() >= 16]
    return found + [(*m.span(), "hex") for m in SURE["hex"].finditer(text)]


def linked_spans(text: str, sure: list[Span]) -> list[Span]:
    """Weak matches outside the sure ones that a complementary part in their scope completes.

    A URL's own path is no second part: opaque matches inside an endpoint don't
    count, and partners don't overlap. Parts of each role are sorted by start and
    by end, so a part's nearest partner on either side takes one binary search.
    """
    taken = sorted(sure)
    weak = []
    for kind, pattern in WEAK.items():
        for m in pattern.finditer(text):
            if kind == "opaque" and not (_DIGIT.search(text, *m.span()) and _SMALL.search(text, *m.span())):
                continue
            at = bisect_left(taken, (m.end(),))
            if at == 0 or taken[at - 1][1] <= m.start():
                weak.append((*m.span(), kind))
    if not weak:
        return []
    places = sorted(s for s in weak if s[2] == "endpoint")

    def in_endpoint(span: Span) -> bool:
        at = bisect_left(places, (span[1],))
        return at > 0 and places[at - 1][0] <= span[0] and span[1] <= places[at - 1][1]

    weak = [s for s in weak if s[2] != "opaque" or not in_endpoint(s)]
    roles: dict[str, list[Span]] = {"secret": [], "name": [], "place": []}
    for span in sorted(sure + weak):
        roles[_PART[span[2]]].append(span)
    ends = {role: sorted(end for _, end, _ in spans) for role, spans in roles.items()}

    def near(start: int, end: int) -> bool:
        return end - start <= SCOPE and "\n\n" not in text[start:end]

    def completed(span: Span) -> bool:
        start, end, kind = span
        if kind == "endpoint" and _LOGIN_URL.match(text, start, end):
            return True
        for role in _COMPLETED_BY[_PART[kind]]:
            before, after = bisect_right(ends[role], start), bisect_left(roles[role], (end,))
            if before and near(ends[role][before - 1], start):
                return True
            if after < len(roles[role]) and near(end, roles[role][after][0]):
                return True
        return False

    return [s for s in weak if completed(s)]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Credentials in every whole text of ``docs`` (``doc_id``, ``text``), one row per row.

    Returns ``doc_id``, ``sure`` and ``spans``: ``kind:start:end`` of the sure
    matches, and of all, ordered by start, joined by commas (code points, end
    exclusive), and ``n_assign``, ``n_access``, ``n_hex``. Null and empty texts
    have none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                sure = sure_spans(text)
                counts = [sum(s[2] == kind for s in sure) for kind in SURE]
                rows.append((*counts, _written(sure), _written(sure + linked_spans(text, sure))))
            counts, texts = list(zip(*rows, strict=True))[:3] or [()] * 3, list(zip(*rows, strict=True))[3:] or [()] * 2
            columns = [pa.array(c, pa.int64()) for c in counts] + [pa.array(c, pa.string()) for c in texts]
            names = ["doc_id", "n_assign", "n_access", "n_hex", "sure", "spans"]
            yield pa.record_batch([batch.column("doc_id"), *columns], names=names)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, n_assign long, n_access long, n_hex long, sure string, spans string"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def redact(text: str, mark: str) -> str:
    """The text with every credential replaced by ``mark``."""
    sure = sure_spans(text)
    out, at = [], 0
    for start, end, _ in sorted(sure + linked_spans(text, sure)):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def without_secrets(docs: DataFrame, *, mark: str = "[secret]") -> DataFrame:
    """All rows and columns of ``docs``, with the credentials in ``text`` replaced by ``mark``."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if t is None else redact(t, mark) for t in (x.as_py() for x in batch.column("text"))]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
