"""Allow or block web addresses by pattern rules.

Running every rule's pattern on every address costs rules times addresses. Instead each rule is
filed under its rarest literal token, counted over the given addresses, and an address fetches only
the rules filed under one of its own tokens. Only these rules' patterns run.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class SiteRule(NamedTuple):
    """Judges a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


SITE_RULES = [
    SiteRule("com", "/", "allow"),
    SiteRule("example.com", "/en/", "block"),
    SiteRule("www.example.com", "/en/", "allow"),
    SiteRule("net", "/es/", "block"),
    SiteRule("net", "/fr/", "block"),
]

#: Words that mark advertising, gambling, drug and adult hosts when they stand alone between punctuation.
BLOCKED_HOST_WORDS = ["ads", "adserver", "bets", "betting", "casino", "escort", "pills", "poker", "porn", "track", "tracker", "viagra", "xxx"]

#: What tokens consist of: ASCII letters and digits, and everything outside ASCII.
_TOKEN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RULE = "array<struct<rule:string,pattern:string,tokens:array<string>,site:boolean,size:int,verdict:string>>"
#: More rules than this are joined by a shuffle.
BROADCAST_RULES = 50_000


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(_TOKEN + "+"), 0))


def _rule_table(spark: SparkSession, site_rules: list[SiteRule], blocked_words: list[str]) -> DataFrame:
    """Both kinds of rules as patterns over ``host + path`` with the tokens that any match must have."""
    rules = []
    for r in site_rules:
        text, lower = r.host + r.path, str.maketrans(_UPPER, _LOWER)
        # The host ends where the rule's does, but a token cut off by the end of the rule's path may go on in the address.
        whole = re.findall(_TOKEN + "+", r.host.translate(lower)) + re.findall(f"{_TOKEN}+(?!{_TOKEN}|$)", r.path.translate(lower))
        if not whole:
            raise ValueError(f"The rule {text!r} has no whole word to find it by")
        rules.append((text, rf"(?s)^([^/]*\.)?{re.escape(r.host.translate(lower))}(?=/|$){re.escape(r.path)}", whole, True, len(text), r.verdict))
    for word in blocked_words:
        rules.append((word, rf"(?s)^([^/]*(?!{_TOKEN})[^/])?{re.escape(word)}(?!{_TOKEN})", [word], False, len(word), "block"))
    rows = [F.struct(F.lit(a), F.lit(b), F.array(*map(F.lit, c)), F.lit(d), F.lit(e), F.lit(f)) for a, b, c, d, e, f in rules]
    return spark.range(1).select(F.inline(F.array(*rows).cast(_RULE) if rows else F.array().cast(_RULE)))


def judge_urls(pages: DataFrame, site_rules: list[SiteRule] = SITE_RULES, blocked_words: list[str] = BLOCKED_HOST_WORDS) -> DataFrame:
    """Each row's ``host``, ``path``, ``rule`` and ``verdict``, next to ``page_id``.

    The longest site rule that fits decides. Without one, ``rule`` is null and the address is blocked
    if its host has a blocked word, else allowed. An address that is null or has no ``://`` has an
    empty host and path and is allowed.
    """
    url = F.col("url").cast("string")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    address = F.concat("host", "path")
    known = parts.select(address.alias("address")).where("address != ''").distinct()
    tokens = known.select("address", F.explode(_tokens(F.col("address"))).alias("token"))

    rules = _rule_table(pages.sparkSession, site_rules, blocked_words)
    few = F.broadcast if len(site_rules) + len(blocked_words) <= BROADCAST_RULES else lambda frame: frame
    literals = rules.select("rule", "site", F.explode("tokens").alias("token"))
    counted = tokens.join(few(literals.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("n"))
    rarest = literals.join(counted, "token", "left").groupBy("rule", "site").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))["token"].alias("token"))
    index = rules.drop("tokens").join(rarest, ["rule", "site"])

    fetched = tokens.join(few(index), "token").where(F.expr("address rlike pattern"))
    judged = fetched.groupBy("address").agg(F.max(F.struct("site", "size", "rule", "verdict")).alias("best"))
    judged = judged.select("address", F.when(F.col("best.site"), F.col("best.rule")).alias("rule"), F.col("best.verdict").alias("verdict"))
    found = parts.withColumn("address", address).join(judged, "address", "left")
    return found.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url"))
