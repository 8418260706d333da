"""Mixing sources to target weights by apportioning equal blocks of words.

Every source is cut into shards of bounded size, and every shard, in a seeded
order of its documents, into blocks of equal length; a small source gets
shorter blocks, so that it too comes near its target. Sainte-Laguë
apportionment hands the mix's blocks to the shards one by one, each to the
highest quotient of its target over the odd number of blocks it has, which
gives whole quotas. A shard then gives its blocks in order, all of them again
if its quota is larger than what it holds. At most one document of a shard is
cut, where its quota ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.tables import WORD_PATTERN, Scratch
from plantline.operators.ordering import with_position

BLOCK_WORDS = 64
#: Blocks that even a small source is cut into, if it has as many words.
SOURCE_BLOCKS = 64
SHARD_WORDS = 1 << 20


def word_count(text: str = "text") -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: list[float], share: float, most_repeats: float
) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` per source.

    Sources in code-point order, null last, weigh ``weights``, repeating. They
    share ``share`` times all words by weight. A target stops at
    ``most_repeats`` times its source; the rest goes to the others by weight,
    until none is above its limit.
    """
    place = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(
        F.array(*map(F.lit, weights)),
        (F.pmod(F.row_number().over(place) - 1, F.lit(len(weights))) + 1).cast("int"),
    ).cast("double")
    limit = F.col("source_size") * F.lit(float(most_repeats))
    # The source with the least limit for its weight is full first. Once those
    # before a source are full, it gets its part of what they leave.
    order = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    total = F.sum("source_size").over(every) * F.lit(float(share))
    left = total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sizes.withColumn("weight", weight).withColumn("level", level)
    full = F.col("level") * F.col("weight") >= limit
    # The level of the first source that isn't full, the highest left, holds for all after it.
    shared = F.max(F.when(~full, F.col("level"))).over(every)
    return levels.select(
        "source",
        "source_size",
        F.when(full, limit).otherwise(shared * F.col("weight")).alias("target"),
    )


def apportion(parties: DataFrame) -> DataFrame:
    """Add ``quota``: whole seats for ``votes``, by the highest Sainte-Laguë quotients.

    The seats number the rounded sum of the votes. The quotients of a party
    that gets its seats with certainty are not listed; those that could go
    either way number about three for each party. They are ranked by a
    distributed sort, and only sums over all parties reach the driver.
    """
    # A decimal sum doesn't hang on the order of its rows.
    votes = F.sum(F.col("votes").cast("decimal(38,6)"))
    total, count = parties.agg(F.coalesce(votes, F.lit(0)), F.count(F.lit(1))).first()
    seats = math.floor(float(total) + 0.5)
    slack = F.col("votes") * F.lit(count / (2 * max(seats, 1)))
    sure = F.greatest(F.floor(F.col("votes") - slack - 1), F.lit(0)).cast("bigint")
    counted = parties.withColumn("sure", sure)
    left = seats - (counted.agg(F.sum("sure")).first()[0] or 0)
    possible = F.sequence(F.col("sure") + 1, F.ceil(F.col("votes") + slack) + 1)
    claims = counted.select("source", "shard", "votes", F.explode(possible).alias("seat"))
    highest = [F.desc(F.col("votes") / (2 * F.col("seat") - 1)), "source", "shard", "seat"]
    won = with_position(claims, highest).filter(F.col("position") <= left)
    won = won.groupBy(F.col("source").alias("of"), F.col("shard").alias("part")).agg(
        F.count(F.lit(1)).alias("won")
    )
    return counted.join(won, F.expr("source <=> of and shard = part"), "left").select(
        *parties.columns, (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota")
    )


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 42,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """What the mix takes of each document: ``id, source, size, source_size, target, taken``.

    ``docs`` has ``id, source`` and ``size``, its number of words, or ``text``
    to count them in. ``taken`` counts words, repeats included: whole passes
    over the document, then its first words. It is at most ``most_repeats``
    times the size, if that is a whole number. Documents without words are
    kept with nothing taken. A null source is a source. The same rows and
    seed give the same mix; rows that repeat are taken each. The columns that
    ``carry`` names are returned too, to tell such rows apart.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    size = F.col("size") if "size" in docs.columns else word_count()
    sized = scratch.store(docs.select("id", "source", size.alias("size"), *carry))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_repeats)
    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    dealt = F.xxhash64(F.lit(seed), "id")
    targets = targets.withColumn("shards", shards)
    placed = scratch.store(
        sized.alias("d")
        .join(targets.alias("t"), F.expr("d.source <=> t.source"))
        .select("id", "d.source", "size", "source_size", "target", "shards", *carry)
        .withColumn("shard", F.pmod(dealt, F.col("shards")))
    )
    parties = placed.groupBy("source", "shard", "source_size", "target").agg(
        F.sum("size").alias("words")
    )
    length = F.greatest(
        F.least(F.floor(F.col("source_size") / SOURCE_BLOCKS), F.lit(block_words)), F.lit(1)
    )
    parties = parties.filter("words > 0").withColumn("blocks", F.ceil(F.col("words") / length))
    votes = F.col("target") / F.col("source_size") * F.col("blocks")
    quotas = apportion(scratch.store(parties.withColumn("votes", votes))).select(
        F.col("source").alias("of"),
        F.col("shard").alias("part"),
        F.least("quota", F.col("blocks") * F.lit(int(most_repeats))).alias("quota"),
        "blocks",
        "words",
    )
    order = Window.partitionBy("source", "shard").orderBy(
        F.xxhash64(F.lit(seed + 1), "id"), "id", "size"
    )
    start = F.coalesce(
        F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    passes = F.floor(F.col("quota") / F.col("blocks"))
    cut = F.floor(F.pmod("quota", "blocks") * F.col("words") / F.col("blocks"))
    part = F.greatest(F.least(cut - F.col("start"), F.col("size")), F.lit(0))
    return (
        placed.withColumn("start", start)
        .join(quotas, F.expr("source <=> of and shard = part"), "left")
        .select(
            "id",
            "source",
            "size",
            "source_size",
            "target",
            F.coalesce(passes * F.col("size") + part, F.lit(0)).cast("bigint").alias("taken"),
            *carry,
        )
    )


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word."""
    # Cut behind each word, so every part is a word with the white space before it.
    parts = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(parts, 1, count), "")
