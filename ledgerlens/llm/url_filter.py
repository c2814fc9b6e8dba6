"""Allow and block rules for URLs, looked up by one literal token each.

A rule is filed under that of its literal tokens which the URLs have least often. The
tokens of a URL fetch the few rules filed under them, and only those run their regular
expression. All of it is DataFrame operations.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_TOKEN = "[^a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over host and path, the whole tokens that any match has, and what it decides.

    ``name`` is reported for host rules. Where several rules match, the greatest ``rank`` decides.
    """

    name: str | None
    regex: str
    tokens: tuple[str, ...]
    verdict: str
    rank: tuple


def host_rule(verdict: str, rule: str) -> UrlRule:
    """A rule like ``example.net/en/``: a host with all its subdomains, and what the path starts with."""
    host, _, path = rule.partition("/")
    whole = f"{host}/{path}"
    tokens = [t for t in re.split(NO_TOKEN, re.sub("[a-z0-9]+$", "", whole.lower())) if t]
    return UrlRule(rule, rf"^([^/]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(tokens), verdict, (1, len(rule), rule))


def word_rule(*words: str) -> UrlRule:
    """Blocks URLs in which these words stand together, whatever separates them."""
    regex = "(^|[^a-zA-Z0-9])" + "[^a-zA-Z0-9]+".join(words) + "([^a-zA-Z0-9]|$)"
    return UrlRule(None, f"(?i){regex}", words, "block", (0, len(regex), regex))


HOST_RULES = (host_rule("block", "net/"), host_rule("allow", "example.net/en/"),
              host_rule("block", "example.com/de/"), host_rule("allow", "org/fr/"))
#: Words that mark spam, advertising, gambling, adult and pirated content in addresses.
WORD_RULES = tuple(word_rule(*x.split()) for x in (
    "cheap pills", "online pharmacy", "viagra", "cialis", "casino", "free slots", "free bets", "sports betting", "payday loans",
    "porn", "xxx", "sex cams", "escorts", "warez", "torrent", "cracked software", "ads track", "adserver", "doubleclick",
    "replica watches", "essay writing service"))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(F.translate(address, CAPITALS, SMALL), NO_TOKEN))


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from values that the driver holds."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                rules: tuple[UrlRule, ...] = HOST_RULES + WORD_RULES, default: str = "allow") -> DataFrame:
    """One row per input row: the id, ``host``, ``path``, the host ``rule`` that decided (else null) and the ``verdict``.

    The longest fitting host rule decides; without one, any matching word rule blocks.
    A null URL, or one without ``://``, has an empty host and path and gets ``default``.
    Repeated rows and null ids are kept; other columns are not read.
    """
    spark = pages.sparkSession
    if without := [r for r in rules if not r.tokens]:
        raise ValueError(f"rules without a literal token can't be filed: {without}")
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = urls.withColumn("address", F.concat("host", "path"))
    words = urls.select("address", F.explode(_tokens(F.col("address"))).alias("token"))
    wanted = _table(spark, [{"token": t} for t in sorted({t for r in rules for t in r.tokens})], "token: string")
    often = {r["token"]: r["count"] for r in words.join(wanted, "token").groupBy("token").count().collect()}
    filed = [{"token": min(r.tokens, key=lambda t: (often.get(t, 0), t)), "regex": r.regex, "place": i, "rule": r.name, "verdict": r.verdict}
             for i, r in enumerate(sorted(rules, key=lambda r: r.rank))]
    filed = _table(spark, filed, "token: string, regex: string, place: int, rule: string, verdict: string")
    matches = (words.join(filed, "token").where("regexp_like(address, regex)").groupBy("address").agg(F.max("place").alias("place"))
               .join(filed.select("place", "rule", "verdict"), "place"))
    return (urls.join(matches, "address", "left")
            .select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which host rule."""
    return filter_urls(read_table(spark, source_dir, "pages"))
