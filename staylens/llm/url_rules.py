"""Judge URLs by many pattern rules without trying every rule on every URL.

Each rule is filed under its rarest literal token, counted over the URLs at hand.
The tokens of a URL fetch the few rules filed under them, and only those run
their regular expression.  All work is done by DataFrame expressions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A pattern for ``host + path`` with tokens that every match contains."""

    name: str | None
    verdict: str
    pattern: str
    tokens: list[str]
    weight: int


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains, and paths that start so."""
    text = (host.translate(str.maketrans(_UPPER, _LOWER)) + path)
    # Only tokens with a boundary on both sides are sure to be tokens of the URL.
    tokens = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", text.translate(str.maketrans(_UPPER, _LOWER)))
    return Rule(host + path, verdict, rf"^(?:[^/]*\.)?\Q{text}\E", tokens or [""], 1 + len(text))


def word_rule(*words: str, verdict: str = "block") -> Rule:
    """A rule for neighbouring words anywhere in host or path."""
    body = "[^a-z0-9]+".join(words)
    return Rule(None, verdict, rf"(?i)(?:^|[^a-z0-9]){body}(?:[^a-z0-9]|$)", list(words), 0)


#: Words that mark link spam, gambling, adult pages and ad trackers.
UNWANTED = [word_rule(*x.split()) for x in (
    "casino", "viagra", "porn", "xxx", "adult x", "cheap pills", "free bets", "spam farm", "ads track")]


def _tokens(text: Column) -> Column:
    """Distinct lower-case tokens of a text; the empty one is always there."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.translate(text, _UPPER, _LOWER), "[^a-z0-9]+")))


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """Verdict on every page: ``page_id, host, path, rule, verdict``.

    ``pages`` needs ``page_id`` and ``url``.  The host is what follows the first
    ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; the path
    follows up to ``?``, ``#`` or the end.  Both are empty without ``://`` and for
    null.  The fitting rule with the longest text wins over shorter ones and over
    word rules, which have no name; without any, the verdict is ``otherwise``.
    Repeated rows are judged each by itself.
    """
    spark = pages.sparkSession
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    urls = (pages.select("page_id", rest.alias("rest"), F.monotonically_increasing_id().alias("row"))
            .withColumn("host", F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), _UPPER, _LOWER))
            .withColumn("path", F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1)).drop("rest"))
    target = F.concat("host", "path")
    listed = spark.createDataFrame([(i, *rule) for i, rule in enumerate(rules)],
                                   "id int, name string, verdict string, pattern string, tokens array<string>, weight int")
    literals = listed.select("id", F.explode("tokens").alias("token"))
    seen = (urls.select(F.explode(_tokens(target)).alias("token")).join(literals.select("token").distinct(), "token")
            .groupBy("token").count())
    filed = (literals.join(seen, "token", "left").groupBy("id")
             .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).alias("rarest"))
             .join(listed, "id").select("id", F.col("rarest.token").alias("token"), "name", "verdict", "pattern", "weight"))
    fitting = F.when(F.expr("concat(host, path) rlike pattern"), F.struct("weight", "name", "verdict"))
    return (urls.withColumn("token", F.explode(_tokens(target))).join(filed, "token", "left")
            .groupBy("row", "page_id", "host", "path").agg(F.max(fitting).alias("best"))
            .select("page_id", "host", "path", F.col("best.name").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
