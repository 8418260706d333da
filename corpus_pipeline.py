"""From raw documents to training sequences: filter, deduplicate, mix, pack.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)``,
where ``docs`` is what the stage before kept, and returns a DataFrame; all but
the last return the columns of the documents table. ``run`` applies them and
stores every stage's result in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import packing, quality, queries, simhash
from plantline.llm.mixing import first_words, mix_sources
from plantline.llm.tables import Scratch, read_table
from plantline.llm.words import tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text scores as good; the model learns from the folder's labels."""
    score = quality.quality_score(queries.fit_on_labels(spark, folder), F.col("text"))
    return docs.filter(score >= quality.KEEP_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Of rows that repeat that id, the one with the smallest values stays, so the
    choice is the same in every run. Documents without an id stay.
    """
    scratch = Scratch(spark, "near-copies")
    ids = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    groups = simhash.simhash_groups(ids, words=4, max_bits=4)
    copies = groups.filter("id <> component_id").select(F.col("id").alias("copy")).distinct()
    repeated = ids.filter("id is not null").groupBy(F.col("id").alias("copy")).count()
    repeated = repeated.filter("count > 1").join(copies, "copy", "left_anti").select("copy")
    # Lists of ids only. Most texts stay where they are; those of repeated ids are compared.
    copies, repeated = scratch.store(copies), scratch.store(repeated)
    is_copy = F.col("doc_id") == F.col("copy")
    kept = docs.join(copies.unionByName(repeated), is_copy, "left_anti")
    # A minimum combines before the shuffle, so an id's many rows never meet in one task.
    again = docs.join(repeated, is_copy, "left_semi")
    one = again.groupBy("doc_id").agg(F.min(F.struct("*")).alias("doc")).select("doc.*")
    return kept.unionByName(one)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them; at most one in a shard is cut short.

    Documents from which nothing is taken are left out. ``n_chars`` follows a
    cut text. Every row counts by itself, also without an id or with a repeated
    one. Further columns come through unchanged, whatever their names.
    """
    # Stored, because numbers given to rows may differ when the rows are read again.
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    stored = Scratch(spark, "mix").store(numbered)
    # The text stands in for a missing id, so the order of the mix doesn't hang on row numbers.
    id_ = F.coalesce(F.col("doc.doc_id").cast("bigint"), F.xxhash64("doc.text"))
    ids = stored.select(id_.alias("id"), "doc.source", "doc.text", "row")
    mixed = mix_sources(ids, queries.MIX_WEIGHTS, carry=("row",)).filter("taken > 0")
    mixed = mixed.select("row", "size", "taken")
    whole = F.floor(F.col("taken") / F.col("size"))
    rest = F.col("taken") % F.col("size")
    # One number for each copy: 0 for a whole text, else the words to keep.
    copies = F.concat(
        F.array_repeat(F.lit(0), whole.cast("int")),
        F.when(rest > 0, F.array(rest.cast("int"))).otherwise(F.array().cast("array<int>")),
    )
    taken = stored.join(mixed, "row").select("doc", F.explode(copies).alias("words"))
    text = first_words(F.col("doc.text"), F.col("words"))
    cut = F.col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    doc = F.when(F.col("words") == 0, F.col("doc")).otherwise(cut)
    return taken.select(doc.alias("doc")).select("doc.*")


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and their place in training sequences."""
    ids = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    return packing.pack_sequences(ids, tokenizer_path()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_copies),
    ("source mix", mix_to_weights),
    ("sequence packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed sequences."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, folder))
    return docs
