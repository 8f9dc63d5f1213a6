"""Allow and block verdicts for URLs by pattern rules behind a token index.

A rule is a pattern over the canonical address ``host/path``: plain text in which
``*`` stands for any characters and ``^`` for one that is no letter or digit, or for
either end.  A leading ``||`` lets the pattern start at the host
or at any label of it, a leading ``|`` at the host only; otherwise it may start
anywhere.  Running every pattern on every URL would cost rules times URLs.  So each
rule is filed under the one of its whole words that fewest URLs have, and a URL runs
only the patterns filed under its own words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES_AT_ONCE = 100_000
TOKEN = re.compile("[a-z0-9]+")
ANY = ""  # index entry of rules without a whole word


@dataclass(frozen=True)
class Rule:
    """A pattern and its verdict; of the rules that fit, the one of highest rank and then longest name wins."""

    name: str
    pattern: str
    verdict: str
    rank: int = 0

    @classmethod
    def site(cls, address: str, verdict: str) -> Rule:
        """Rule for a host with its subdomains, and for the paths that start as the address does."""
        return cls(address, f"||{address}", verdict, rank=1)

    @property
    def order(self) -> tuple:
        return self.rank, len(self.name), self.name

    def regex(self) -> str:
        anchor = r"(?:[^/]*\.)?" if self.pattern.startswith("||") else "" if self.pattern.startswith("|") else ".*"
        special = {"*": ".*", "^": "(?:[^A-Za-z0-9]|^|$)"}
        return anchor + "".join(special.get(c, re.escape(c)) for c in self.pattern.lstrip("|"))

    def tokens(self) -> list[str]:
        """Words that every fitting address has whole, since something else bounds them on both sides."""
        text, anchored = self.pattern.lstrip("|"), self.pattern.startswith("|")
        # Only the host is lower-cased, and words are compared in lower case.
        return [
            m[0].lower()
            for m in re.finditer("[A-Za-z0-9]+", text)
            if (text[m.start() - 1] != "*" if m.start() else anchored) and m.end() < len(text) and text[m.end()] != "*"
        ]


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = "allow", url_col: str = "url", into: str = "judged"
) -> DataFrame:
    """Add a column ``into`` with ``host``, ``path``, ``rule``, ``rank`` and ``verdict`` of every URL.

    ``rule`` is the winning rule's name and null where no rule fits and the verdict is
    ``default``.  Null URLs and texts without ``://`` have an empty host and path and
    fit no rule that names a host.  All other columns stay as they are.  Any number of
    rules may be given: tasks hold ``RULES_AT_ONCE`` of them at a time, and the best of
    one pass meets those of the next.
    """
    rare = _token_counts(pages, rules, url_col)
    best = F.lit(None).cast("string")
    address = F.concat(url_host(F.col(url_col)), url_path(F.col(url_col)))
    for i in range(0, len(rules), RULES_AT_ONCE):
        best = _judge(rules[i : i + RULES_AT_ONCE], rare)(address, best)
    # The winner travels as "rank, verdict, name" text between passes.
    won = F.split(best, "\t", 3)
    return pages.withColumn(
        into,
        F.struct(
            url_host(F.col(url_col)).alias("host"),
            url_path(F.col(url_col)).alias("path"),
            F.get(won, F.lit(2)).alias("rule"),
            F.get(won, F.lit(0)).cast("int").alias("rank"),
            F.coalesce(F.get(won, F.lit(1)), F.lit(default)).alias("verdict"),
        ),
    )


def _token_counts(pages: DataFrame, rules: Sequence[Rule], url_col: str) -> dict[str, int]:
    """In how many URLs each word of the rules occurs."""
    spark = pages.sparkSession
    words = spark.createDataFrame([(t,) for t in sorted({t for r in rules for t in r.tokens()})], "token string")
    address = F.concat(url_host(F.col(url_col)), url_path(F.col(url_col)))
    found = pages.select(F.explode(F.array_distinct(F.split(F.lower(address), "[^a-z0-9]+"))).alias("token"))
    return {r["token"]: r["count"] for r in found.groupBy("token").count().join(words, "token").collect()}


def _judge(rules: Sequence[Rule], rare: dict[str, int]):
    index: dict[str, list[Rule]] = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens(), key=lambda t: (rare.get(t, 0), t), default=ANY)].append(rule)

    @F.pandas_udf("string")
    def judge(addresses: pd.Series, best: pd.Series) -> pd.Series:
        compiled: dict[Rule, re.Pattern] = {}
        out = []
        for address, so_far in zip(addresses, best):
            winner = None
            for token in {ANY, *TOKEN.findall(address.lower())}:
                for rule in index.get(token, ()):
                    if winner and rule.order <= winner.order:
                        continue
                    if rule not in compiled:
                        compiled[rule] = re.compile(rule.regex(), re.DOTALL)
                    if compiled[rule].match(address):
                        winner = rule
            if so_far:
                rank, _, name = so_far.split("\t", 2)
                if winner is None or (int(rank), len(name), name) > winner.order:
                    out.append(so_far)
                    continue
            out.append(f"{winner.rank}\t{winner.verdict}\t{winner.name}" if winner else None)
        return pd.Series(out, dtype=object)

    return judge
