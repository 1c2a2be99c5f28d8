"""Judge URLs by a list of hosts and paths, and those it doesn't name by rules mined from those it does.

A URL is described by items for all its parts: the labels of its host, the parts
of its path, those of its query and fragment, a file extension and whether it has
a query. They come in groups of up to :data:`MOST_ITEMS`, in which FP-growth finds
the combinations that mostly come with one verdict: a long URL has more groups,
not combinations without end. The number of such rules depends on the least
support, not on the number of URLs, so they reach every task as a constant: an
index from item to rules.
Everything runs on Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOST_LABELS = 4
PATH_PARTS = 3
#: Host labels, path parts, extension and query: bounds the combinations that one group of items can have.
MOST_ITEMS = HOST_LABELS + PATH_PARTS + 2
#: Of host labels, path parts and query parts each, how many every further group takes.
FURTHER = MOST_ITEMS // 3
_VERDICT = "verdict:"
_RULES = "array<struct<doubt: double, rarity: double, verdict: string, size: int, items: array<string>>>"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules``, pairs of verdict and ``host/path``, that names the URL; null if none does.

    A rule names its host and all hosts below it, where the path begins with
    the rule's.
    """
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        named = (host == name) | F.endswith(host, F.lit(f".{name}"))
        value = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        found = F.when(named & F.startswith(path, F.lit(slash + start)), value).otherwise(found)
    return found


def _numbered(name: str, words: Column) -> Column:
    """Words marked with their kind and place."""
    return F.transform(words, lambda w, i: F.concat(F.lit(name), i, F.lit(":"), w))


def url_items(url: Column, host: Column, path: Column) -> Column:
    """What a URL consists of, as groups of distinct marked words; numbers count as one word.

    The first group has the last host labels, the first path parts, the extension
    and whether there is a query; further ones have what follows. An item's place
    fixes its group, so a combination within a group is counted once per URL.
    """

    def words(text: Column, separator: str) -> Column:
        return F.transform(F.filter(F.split(text, separator), lambda p: p != ""), lambda p: F.regexp_replace(F.lower(p), "[0-9]+", "0"))

    labels = _numbered("host", F.reverse(F.split(host, r"\.")))
    parts = _numbered("path", words(path, "/"))
    tail = _numbered("tail", words(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(.*)$", 1), "[?&#]"))
    extension = F.regexp_extract(path, r"\.([A-Za-z]{1,5})$", 1)
    others = F.array(
        F.when(extension != "", F.concat(F.lit("type:"), F.lower(extension))),
        F.when(F.contains(url, F.lit("?")), F.lit("query")),
    )
    first = F.concat(F.slice(labels, 1, HOST_LABELS), F.slice(parts, 1, PATH_PARTS), others)
    starts = ((labels, HOST_LABELS), (parts, PATH_PARTS), (tail, 0))
    most = F.greatest(*[F.coalesce(F.size(words) - start, F.lit(0)) for words, start in starts])

    def further(group: Column) -> Column:
        return F.concat(*[F.slice(words, group * FURTHER + (start + 1), F.lit(FURTHER)) for words, start in starts])

    groups = F.when(most > 0, F.transform(F.sequence(F.lit(0), F.ceil(most / FURTHER).cast("int") - 1), further))
    return F.concat(F.array(F.filter(first, lambda x: x.isNotNull())), F.coalesce(groups, F.array().cast("array<array<string>>")))


def _index(rules: DataFrame) -> Column:
    """For each item the rules that it comes first in: a constant built from all rules."""
    rule = F.struct((-F.col("confidence")).alias("doubt"), (-F.col("support")).alias("rarity"), "verdict", "size", "items")
    by_item = rules.withColumn("size", F.size("items")).groupBy(F.array_min("items").alias("item"))
    lists = by_item.agg(F.collect_list(rule).alias("rules"))
    index = lists.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("item", "rules"))))).first()[0]
    return F.from_json(F.lit(index), f"map<string, {_RULES}>")


def _strongest(items: Column, index: Column) -> Column:
    """Of the rules whose items all occur, the most certain, then most frequent, then shortest; null if none does."""
    listed = F.flatten(F.transform(items, lambda i: F.coalesce(index[i], F.array().cast(_RULES))))
    return F.array_min(F.filter(listed, lambda r: F.size(F.array_except(r["items"], items)) == 0))


def mine_rules(labelled: DataFrame, *, support: float = 0.001, confidence: float = 0.8) -> DataFrame:
    """Item combinations that mostly come with one verdict.

    ``labelled`` holds ``items`` and ``verdict``. A rule's combination and
    verdict occur together in at least the share ``support`` of its rows, and
    at least the share ``confidence`` of the rows with the combination have the
    verdict. Rules that a stronger one with some of their items always
    overrules are left out. Returns ``items``, ``verdict``, ``confidence`` and
    ``support``.
    """
    marked = F.concat(F.lit(_VERDICT), "verdict")
    baskets = labelled.where("verdict is not null").select(F.concat("items", F.array(marked)).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    verdict = F.element_at("consequent", 1)
    rules = model.associationRules.where(F.startswith(verdict, F.lit(_VERDICT))).select(
        F.array_sort("antecedent").alias("items"),
        F.substring(verdict, len(_VERDICT) + 1, 1 << 20).alias("verdict"),
        "confidence",
        "support",
    )
    return rules.where(_strongest(F.col("items"), _index(rules))["items"] == F.col("items"))


def judge_urls(
    pages: DataFrame,
    listed: Sequence[tuple[str, str]],
    *,
    support: float = 0.001,
    confidence: float = 0.8,
    otherwise: str = "allow",
) -> DataFrame:
    """A verdict on every URL.

    ``listed`` are pairs of verdict and ``host/path``. The URLs that they name
    are the examples from which rules for all others are mined. A URL to which
    no mined rule applies gets the verdict ``otherwise``.

    Returns one row per row of ``pages`` (``page_id``, ``url``): ``page_id``,
    ``host``, ``path``, ``rule`` (the list's, else null) and ``verdict``. A null
    URL or one without ``://`` has an empty host and path. Null and repeated
    ``page_id`` are kept; other columns are not read.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    found = parts.withColumn("listed", listed_rule(F.col("host"), F.col("path"), listed))
    found = found.withColumn("groups", url_items(F.col("url"), F.col("host"), F.col("path")))
    examples = found.where("listed is not null").select("groups", "listed.verdict")
    urls, groups = examples.agg(F.count("*"), F.coalesce(F.sum(F.size("groups")), F.lit(0))).first()
    if groups > urls:
        # The least support is a share of the URLs, of which each has one group or more.
        support = (max(math.ceil(support * urls), 1) - 0.5) / groups
    rules = mine_rules(examples.select(F.explode("groups").alias("items"), "verdict"), support=support, confidence=confidence)
    items = F.flatten("groups")
    verdict = F.coalesce("listed.verdict", _strongest(items, _index(rules))["verdict"], F.lit(otherwise))
    return found.select("page_id", "host", "path", "listed.rule", verdict.alias("verdict"))
