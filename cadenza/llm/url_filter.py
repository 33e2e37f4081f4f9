"""Judging web addresses by many pattern rules.

A rule is indexed under the rarest word of its pattern, as counted over the
addresses themselves.  The words of an address fetch the few rules that could
match it, and only those run their regular expressions.

Two forms of pattern exist.  ``example.net/en/`` (no star or caret) names a
site: that host and its subdomains, with paths that start with ``/en/``.
Anything else is matched anywhere in host and path, in upper or lower case:
``*`` stands for any text and ``^`` for a character that is no letter or
digit, or an end."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Patterns of address parts that mark advertising, betting, adult and spam pages.
UNWANTED = ["^ads^", "^adserver^", "^adult^", "^bets^", "^betting^", "^casino^", "^doubleclick^",
            "^gambling^", "^porn^", "^spam^", "^xxx^"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lower(column) -> F.Column:
    return F.translate(column, _UPPER, _LOWER)


def split_url(url) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty when it
    is null or holds no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), "^[^?#]*", 0)
    host = F.regexp_extract(rest, "^[^/]*", 0)
    return _lower(host), rest.substr(F.length(host) + 1, F.length(rest))


def compile_rule(pattern: str) -> tuple[str, list[str], bool]:
    """The regular expression over host and path, the whole words that every
    matching address holds, and whether the pattern names a site."""
    if not re.search(r"[*^]", pattern):
        host, slash, path = pattern.partition("/")
        words = re.findall(r"[a-z0-9]+", host)
        # The path is a prefix: its last word may go on in the address.
        words += re.findall(r"[a-z0-9]+(?=[^A-Za-z0-9])", path)
        return rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", words, True
    parts = re.split(r"([*^])", pattern)
    regex = "".join({"*": "(?s:.*)", "^": r"(?:^|$|[^A-Za-z0-9])"}.get(p, re.escape(p)) for p in parts)
    return "(?i)" + regex, re.findall(r"(?<=\^)[a-z0-9]+(?=\^)", pattern), False


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """``(rule, action)`` pairs as a table with compiled patterns."""
    rows = []
    for pattern, action in rules:
        regex, words, site = compile_rule(pattern)
        rows.append(F.struct(F.lit(pattern).alias("rule"), F.lit(action).alias("action"),
                             F.lit(regex).alias("regex"), F.lit(site).alias("site"),
                             F.array(*[F.lit(w) for w in words]).cast("array<string>").alias("words")))
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(urls: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """One row per distinct address that some rule matches: ``url, rule,
    action, site``.

    Site rules go before others; then the longest pattern wins, ties to the
    one first in the alphabet.  Null addresses, and those without ``://``,
    match nothing.  Rules without a whole word are tried on every address."""
    distinct = urls.select(F.col(url_column).alias("url")).where(F.instr(F.col(url_column), "://") > 0).distinct()
    host, path = split_url(F.col("url"))
    # The empty word belongs to every address and to rules without words.
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.split(_lower(F.concat(host, path)), "[^a-z0-9]+")))
    tokens = distinct.select("url", F.concat(host, path).alias("address"), F.explode(words).alias("word"))

    literals = rules.select("rule", "regex", F.explode_outer("words").alias("word")).select(
        "rule", "regex", F.coalesce("word", F.lit("")).alias("word"))
    counts = (tokens.join(literals.select("word").distinct(), "word")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    index = (literals.join(counts, "word", "left")
             .groupBy("rule", "regex")
             .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("rarest"))
             .select("rule", "regex", F.col("rarest.word").alias("word")))
    compiled = index.join(rules.select("rule", "action", "site"), "rule")
    matched = tokens.join(compiled, "word").where(F.expr("address rlike regex"))
    best = F.min(F.struct(~F.col("site"), -F.length("rule"), "rule", "action", "site"))
    return matched.groupBy("url").agg(best.alias("best")).select(
        "url", "best.rule", "best.action", "best.site")
