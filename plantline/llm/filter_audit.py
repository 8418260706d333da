"""How document filters interact: what each removes behind the others, in every order.

Every filter leaves one table with the ids of the documents that fail it, so
filters may run anywhere and at any time before the audit. Left-semi and
left-anti joins with these tables part the documents into groups that fail the
same filters; such documents share their fate in any order. The groups then
meet every prefix of every order in the same way: those that fail a filter of the
prefix are gone, the others reach the next filter, which removes or keeps them.
"""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.tables import WORD_PATTERN, Scratch

_COUNTS = ("documents", "good", "toxic")


def fail_groups(docs: DataFrame, failing: dict[str, DataFrame], scratch: Scratch) -> DataFrame:
    """``part, fails``, the documents that fail exactly these filters, and how many are labelled."""
    rows = docs.select("id", "part", "good", "toxic", F.array().cast("array<string>").alias("fails"))
    for name, ids in failing.items():
        # Stored, as both joins read it; a lost executor then repeats one filter only.
        stored = scratch.store(rows)
        failed = stored.join(ids, "id", "left_semi").withColumn("fails", F.array_append("fails", F.lit(name)))
        rows = failed.unionByName(stored.join(ids, "id", "left_anti"))
    return rows.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if("good").alias("good"),
        F.count_if("toxic").alias("toxic"),
    )


def _texts(values: list[list[str]]) -> Column:
    return F.array(*[F.array(*map(F.lit, v)).cast("array<string>") for v in values])


def turn_counts(groups: DataFrame, filters: list[str]) -> DataFrame:
    """What each filter does behind each set of others: one row per part, ``before`` and ``filter``."""
    sets = [list(s) for n in range(len(filters)) for s in combinations(filters, n)]
    fails = groups.select("fails", F.explode("fails").alias("filter")).distinct()
    turns = (
        groups.withColumn("before", F.explode(_texts(sets)))
        .withColumn("filter", F.explode(F.array_except(F.array(*map(F.lit, filters)), "before")))
    )
    # Groups that a filter of the prefix has removed already.
    members = turns.select("before", F.explode("before").alias("filter")).distinct()
    gone = fails.join(members, "filter").select("fails", "before").distinct()
    survivors = turns.join(gone, ["fails", "before"], "left_anti")
    failing = turns.join(fails, ["fails", "filter"], "left_semi")
    fates = {
        "kept": survivors.join(fails, ["fails", "filter"], "left_anti"),
        "removed": survivors.join(fails, ["fails", "filter"], "left_semi"),
        "redundant": failing.join(gone, ["fails", "before"], "left_semi"),
        "none": turns,
    }
    tagged = None
    for fate, rows in fates.items():
        rows = rows.select("part", "before", "filter", *_COUNTS, F.lit(fate).alias("fate"))
        tagged = rows if tagged is None else tagged.unionByName(rows)

    def total(count: str, fate: str) -> Column:
        return F.sum(F.when(F.col("fate") == fate, F.col(count)).otherwise(0)).cast("bigint")

    return tagged.groupBy("part", "before", "filter").agg(
        total("documents", "kept").alias("kept"),
        total("documents", "removed").alias("removed"),
        total("documents", "redundant").alias("redundant"),
        total("good", "removed").alias("good_lost"),
        total("toxic", "removed").alias("toxic_lost"),
    )


def audit_filters(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Survivors, removals, redundancies and label losses of every step of every filter order.

    ``docs`` has ``id bigint, part string, good boolean, toxic boolean``;
    ``failing`` maps each filter to a table of the ids that fail it. One row per
    part, order (``filter_order array<string>``) and ``step``, counting from 1:
    ``kept`` documents after the step, ``removed`` by it, ``redundant`` ones that
    fail its filter but were gone before, ``unique_fails`` that fail no other
    filter, ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, the
    filter's removals summed over all orders.

    Rows that repeat an id count one by one and share its failures. Rows
    without an id fail nothing, as no table can name them. A null label is
    neither good nor toxic. No documents give no rows. The result has n! * n rows
    for each part, so it suits some seven filters at most.
    """
    filters = list(failing)
    scratch = Scratch(docs.sparkSession, "filter-audit")
    groups = scratch.store(fail_groups(docs, failing, scratch))
    turns = scratch.store(turn_counts(groups, filters))
    orders = _texts([list(order) for order in permutations(filters)])
    steps = (
        turns.select("part").distinct()
        .withColumn("filter_order", F.explode(orders))
        .select("part", "filter_order", F.posexplode("filter_order").alias("at", "filter"))
        .withColumn("before", F.slice("filter_order", F.lit(1), F.col("at")))
        # In the order in which the sets of ``turns`` list their filters.
        .withColumn("before", F.filter(F.array(*map(F.lit, filters)), lambda f: F.array_contains("before", f)))
    )
    alone = turns.filter(F.size("before") == len(filters) - 1).select(
        "part", "filter", F.col("removed").alias("unique_fails")
    )
    found = steps.join(turns, ["part", "before", "filter"]).join(alone, ["part", "filter"])
    return found.select(
        "part",
        "filter_order",
        (F.col("at") + 1).cast("int").alias("step"),
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def text_facts(docs: DataFrame) -> DataFrame:
    """What the text filters look at, from one read of ``id, text``; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN})"), F.lit(1))
    return docs.select(
        "id",
        F.size(words).alias("words"),
        F.size(F.array_distinct(words)).alias("distinct_words"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"),
        F.length(text).alias("characters"),
        text.rlike(r"[#$%&*|]").alias("symbols"),
        F.unhex(F.md5(text)).alias("digest"),
    )


def failing_ids(facts: DataFrame, scratch: Scratch) -> dict[str, DataFrame]:
    """One stored table of failing ids per text filter.

    A: under 200 words. B: less than half of the words are distinct. C: over 3%
    of the characters are capitals. D: holds a symbol of ``#$%&*|``. E: a
    document with a smaller id has the same text.
    """
    fails = {
        "A": facts.filter("words < 200"),
        "B": facts.filter("100 * distinct_words < 50 * words"),
        "C": facts.filter("100 * capitals > 3 * characters"),
        "D": facts.filter("symbols"),
        # All but the first of each text, found without bringing its copies together.
        "E": facts.join(facts.groupBy("digest").agg(F.min("id").alias("id")), "id", "left_anti"),
    }
    return {name: scratch.store(rows.select("id").filter("id is not null")) for name, rows in fails.items()}
