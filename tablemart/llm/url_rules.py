"""Allow and block rules for URLs, found by the rarest token of each rule."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile("[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """A rule in the notation of ad-block lists, over host and path.

    ``||`` at the start fits the host and its subdomains, ``*`` any characters,
    ``^`` a character other than a letter, digit, ``_``, ``-``, ``.`` or ``%``,
    or the end.  The rule of the highest rank wins, then the longest pattern,
    then the first.
    """

    pattern: str
    verdict: str
    rank: int = 0

    @property
    def name(self) -> str:
        return self.pattern.removeprefix("||")

    def regex(self) -> str:
        parts = {"*": ".*", "^": r"(?:[^\w.%-]|\Z)"}
        body = "".join(parts.get(c) or re.escape(c) for c in self.name)
        return (r"\A(?:[^/]*\.)?" if self.pattern.startswith("||") else "") + body

    def tokens(self) -> set[str]:
        """Tokens that every fitting URL holds whole: those with a fixed
        character or the start of a host label on either side."""
        name = self.name.lower()
        found = set()
        for m in _TOKEN.finditer(name):
            open_left = m.start() == 0 and not self.pattern.startswith("||") or name[m.start() - 1 : m.start()] == "*"
            if not open_left and m.end() < len(name) and name[m.end()] != "*":
                found.add(m.group())
        return found


# Hosts and paths that are decided whatever the other rules say.
SITE_RULES: tuple[UrlRule, ...] = (
    UrlRule("||net/", "block", 1),
    UrlRule("||example.net/en/", "allow", 1),
    UrlRule("||example.com/de/", "block", 1),
    UrlRule("||org/fr/", "allow", 1),
)
# Words by which sites of unwanted kinds name themselves.
UNWANTED_WORDS = {
    "gambling": ("casino", "casinos", "poker", "slots", "jackpot", "bets", "betting"),
    "pills": ("pills", "viagra", "cialis"),
    "adult": ("porn", "xxx", "escorts"),
    "advertising": ("ads", "adserver", "adtracker", "popups"),
    "link farms": ("spam", "linkfarm", "backlinks"),
}
# A word counts as a whole label of the host or as a part between hyphens.
WORD_FORMS = ("||{}.", "||{}-", "-{}.", "-{}-", "-{}/", ".{}/")
SPAM_RULES: tuple[UrlRule, ...] = (
    *(UrlRule(form.format(word), "block") for words in UNWANTED_WORDS.values() for word in words for form in WORD_FORMS),
    UrlRule("||adult-x", "block"),
    UrlRule("/click-here/", "block"),
)


def host_of(url: Column) -> Column:
    """Lower-cased host with user and port; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"\A(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Path up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"\A(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _address_tokens(address: Column) -> Column:
    return F.array_distinct(F.split(F.lower(address), "[^a-z0-9]+"))


def token_counts(addresses: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """In how many addresses each token of the rules occurs: at most one entry
    for each token of the rules reaches the driver."""
    wanted = sorted(set().union(*(r.tokens() for r in rules)))
    kept = F.array_intersect(_address_tokens(F.col("address")), F.array(*map(F.lit, wanted)).cast("array<string>"))
    rows = addresses.select(F.explode(kept).alias("token")).groupBy("token").count().collect()
    return {t: 0 for t in wanted} | {r["token"]: r["count"] for r in rows}


class RuleIndex:
    """Rules by their rarest token; those without one are tried on every URL."""

    def __init__(self, rules: Sequence[UrlRule], counts: dict[str, int]):
        best = sorted(rules, key=lambda r: (-r.rank, -len(r.name)))
        self.rules = [(r.name, r.verdict, re.compile(r.regex(), re.S)) for r in best]
        self.by_token: dict[str, list[int]] = {}
        for number, rule in enumerate(best):
            token = min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default="")
            self.by_token.setdefault(token, []).append(number)

    def decide(self, address: str) -> tuple[str, str] | None:
        """Name and verdict of the winning rule."""
        tokens = {"", *_TOKEN.findall(address.lower())}
        candidates = sorted(number for t in tokens for number in self.by_token.get(t, ()))
        return next((self.rules[n][:2] for n in candidates if self.rules[n][2].search(address)), None)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = SITE_RULES + SPAM_RULES,
    default: str = "allow",
    url: str = "url",
    page_id: str = "page_id",
) -> DataFrame:
    """page_id, host, path, rule (NULL if none fits), rank of the rule and
    verdict of every page.

    URLs are cut into tokens, and each token fetches the rules indexed under
    it; only their regular expressions run.  As every rule is indexed under the
    token that is rarest in these URLs, most URLs run none.

    A URL that is NULL or lacks ``://`` has an empty host and path and gets the
    default unless a rule fits the empty address.  Repeated rows are judged
    alike; other columns are not read.
    """
    parts = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    index = RuleIndex(rules, token_counts(parts.select(F.concat("host", "path").alias("address")), rules))
    ranks = {r.name: r.rank for r in rules}

    @F.pandas_udf("rule string, rank int, verdict string")
    def decide(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for addresses in batches:
            found = [index.decide(a) or (None, default) for a in addresses]
            yield pd.DataFrame({"rule": [f[0] for f in found], "rank": [ranks.get(f[0], 0) for f in found], "verdict": [f[1] for f in found]})

    judged = parts.withColumn("decision", decide(F.concat("host", "path")))
    return judged.select("page_id", "host", "path", "decision.*")
