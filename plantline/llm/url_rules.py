"""Verdicts for URLs from pattern rules, found through each rule's rarest token.

A rule names a host and the start of a path. Its letters-and-digits tokens
must all stand in any URL that it fits, so one of them is enough to look the
rule up: the one that the fewest URLs hold. Each URL's tokens fetch the rules
filed under them, and only those rules' regular expressions are run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.llm.tables import Scratch

_TOKEN = "[A-Za-z0-9]+"
#: What a URL gets when no rule fits it.
DEFAULT_VERDICT = "allow"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def _quoted(text: Column) -> Column:
    """A regular expression for the text itself."""
    return F.regexp_replace(text, r"([^A-Za-z0-9])", r"\\$1")


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """``token, rule, verdict, pattern``: each rule under its token that fewest URLs hold.

    ``rules`` has ``host, path, verdict``; ``url_tokens`` one ``token`` per row.
    A rule without any token is filed under the empty one, which every URL has.
    """
    text = F.concat("host", "path")
    # No host holds a slash, so the first one ends it, whatever the path holds.
    pattern = F.concat(F.lit(r"^([^/]*\.)?"), _quoted(F.col("host")), F.lit("/"), _quoted(F.col("path")))
    known = rules.select(text.alias("rule"), "verdict", pattern.alias("pattern"))
    # The path's last token may go on in a URL; it can't be looked up.
    whole = F.regexp_replace("rule", f"(/[^/]*?){_TOKEN}$", "$1")
    filed = known.withColumn("token", F.explode_outer(_tokens(whole)))
    wanted = filed.select("token").distinct()
    seen = url_tokens.join(wanted, "token", "left_semi").groupBy("token").count()
    filed = filed.join(seen, "token", "left").groupBy("rule", "verdict", "pattern").agg(
        F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")
    )
    return filed.withColumn("token", F.coalesce("token", F.lit("")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``id, host, path, rule, verdict`` for every row of ``id, url``.

    A rule (``host, path, verdict``) fits its host and all hosts under it, if
    the URL's path starts with the rule's. The longest rule that fits wins,
    of equally long ones the first by text, and among equal rules the first
    verdict. URLs that no rule fits get ``default`` and a null rule. Hosts of
    rules are lower case; a null path is an empty one. Rows that repeat are
    judged each.
    """
    rules = rules.select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.filter("host is not null")
    host, path = url_parts(F.col("url"))
    urls = pages.select("id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("row", F.monotonically_increasing_id())
    tokens = F.array_distinct(F.concat(F.array(F.lit("")), _tokens(F.concat_ws("/", "host", "path"))))
    seen = urls.select("*", F.explode(tokens).alias("token"))
    # Stored, so its size is known: a small index is broadcast, and URLs aren't shuffled by
    # token; one above Spark's broadcast limit is joined by sorting, with hot tokens split.
    index = Scratch(pages.sparkSession, "url-rules").store(index_rules(rules, seen.select("token")))
    fits = F.rlike(F.concat_ws("/", "host", "path"), F.col("pattern"))
    # Rows of one URL leave the same task, so they are combined before the shuffle.
    first = F.min(
        F.when(
            fits,
            F.struct((-F.length("rule")).alias("minus"), F.col("rule"), F.col("verdict")),
        )
    )
    judged = (
        seen.join(index, "token", "left")
        .groupBy("row", "id", "host", "path")
        .agg(first.alias("first"))
    )
    return judged.select(
        "id",
        "host",
        "path",
        F.col("first.rule").alias("rule"),
        F.coalesce("first.verdict", F.lit(default)).alias("verdict"),
    )
