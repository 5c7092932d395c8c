"""Judging web addresses by many pattern rules.

Every rule is a regular expression that needs certain literal tokens. The rule
is filed under the one of them that the fewest addresses have, so an address
looks up its own tokens and runs only the few rules filed there. The work for
an address does not grow with the number of rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """One rule over host and path, written together.

    tokens: runs of a-z and 0-9 that stand alone in every address the pattern
        matches. rank: of several rules that match, the highest rank decides,
        then the smaller name. listed: the rule names a place, rather than a
        kind of site.
    """

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int
    listed: bool = False


def place_rule(place: str, verdict: str) -> UrlRule:
    """A rule for `host/path`: that host and its subdomains, below that path."""
    ended = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", place.lower())
    pattern = r"^(?:[^/]*\.)?" + re.escape(place)
    return UrlRule(place, pattern, tuple(ended), verdict, 1_000 + len(place), listed=True)


def topic_rule(*tokens: str) -> UrlRule:
    """Blocks addresses with these words in a row, parted by one character."""
    pattern = r"(?<![a-z0-9])" + "[^a-z0-9]".join(map(re.escape, tokens)) + r"(?![a-z0-9])"
    return UrlRule("-".join(tokens), "(?i)" + pattern, tokens, BLOCK, len(tokens))


PLACES = (
    place_rule("net/", BLOCK),
    place_rule("example.net/en/", ALLOW),
    place_rule("example.com/de/", BLOCK),
    place_rule("org/fr/", ALLOW),
)
# Words in addresses of gambling, adult, drug, advertising and spam sites.
TOPICS = (
    topic_rule("casino"),
    topic_rule("poker"),
    topic_rule("betting"),
    topic_rule("free", "bets"),
    topic_rule("adult"),
    topic_rule("porn"),
    topic_rule("xxx"),
    topic_rule("cheap", "pills"),
    topic_rule("viagra"),
    topic_rule("ads", "track"),
    topic_rule("adserver"),
    topic_rule("spam"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for null or an address without `://`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Path up to a query or fragment; empty for null or without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def token_counts(addresses: DataFrame, rules: Iterable[UrlRule]) -> dict[str, int]:
    """In how many rows of `address` each token of the rules occurs.

    The result has at most one entry for each token of the rules.
    """
    wanted = sorted({t for r in rules for t in r.tokens})
    tokens = F.array_distinct(F.regexp_extract_all(F.lower("address"), F.lit("[a-z0-9]+"), F.lit(0)))
    found = F.explode(F.array_intersect(tokens, F.lit(wanted)))
    return {r["token"]: r["n"] for r in addresses.select(found.alias("token")).groupBy("token").agg(F.count("*").alias("n")).collect()}


class RuleIndex:
    """Rules filed under their rarest token."""

    def __init__(self, rules: Sequence[UrlRule], counts: dict[str, int]):
        self._filed = defaultdict(list)
        for rule in rules:
            # A rule without a token of its own must be tried on every address.
            key = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=None)
            self._filed[key].append((rule, re.compile(rule.pattern)))

    def candidates(self, address: str):
        for token in {None, *re.findall(r"[a-z0-9]+", address.lower())}:
            yield from self._filed.get(token, ())

    def best(self, address: str) -> UrlRule | None:
        hits = [rule for rule, pattern in self.candidates(address) if pattern.search(address)]
        return min(hits, key=lambda r: (-r.rank, r.name), default=None)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = (*PLACES, *TOPICS)) -> DataFrame:
    """Verdict on every page's address.

    pages: `page_id`, `url`; other columns are ignored, repeated rows judged
        one by one.
    Returns page_id, host, path, rule (the place rule that decided, else null),
    topic (the topic rule that decided, else null), verdict: that of the best
    rule, `allow` without any. Null or malformed addresses have an empty host
    and path and are allowed.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    address = F.concat("host", "path")
    counts = token_counts(split.select(address.alias("address")), rules)

    @F.pandas_udf("rule string, topic string, verdict string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(rules, counts)
        for batch in batches:
            best = [index.best(a) for a in batch]
            yield pd.DataFrame(
                {
                    "rule": [r.name if r and r.listed else None for r in best],
                    "topic": [r.name if r and not r.listed else None for r in best],
                    "verdict": [r.verdict if r else ALLOW for r in best],
                }
            )

    return split.withColumn("_best", judged(address)).select("page_id", "host", "path", "_best.*")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
