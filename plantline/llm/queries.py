"""Corpus jobs: each operator over the whole table it is meant for.

Every job takes ``(spark, folder)``, reads the tables stored as Parquet in
the folder and returns one row for each row of its input, unless its
docstring says otherwise.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import (
    filter_audit,
    hard_negatives,
    kd_search,
    mixing,
    near_vectors,
    packing,
    quality,
    sharding,
    simhash,
    token_counts,
    token_files,
    url_rules,
)
from plantline.llm.tables import Scratch, read_table, with_usable_vectors
from plantline.llm.words import tokenizer_path
from plantline.session import new_work_dir

#: Source weights of the mix, repeating over the sources in order.
MIX_WEIGHTS = [5.0, 2.0, 1.0]
#: Most tokens of a document before it counts as over the limit.
TOKEN_LIMIT = 2_048
SHARDS = 24
#: Verdicts for web pages: host and everything under it, path prefix, verdict.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _documents(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    columns = [F.col("doc_id").cast("bigint").alias("id"), "text", *more]
    return read_table(spark, folder, "documents").select(*columns)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def whole_steps(vectors: DataFrame, vector: str = "vector") -> DataFrame:
    """Usable vectors with their components rounded down to 256ths, so that scores are exact."""
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return with_usable_vectors(vectors, vector).withColumn(vector, steps)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the highest inner product, for every 50th vector.

    Components are first rounded down to 256ths, so scores are exact whole
    numbers. One row for each query and rank.
    """
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("vector")
    )
    whole = whole_steps(vectors)
    found = kd_search.top_k_inner_product(whole.filter("id % 50 = 0"), whole, k=5)
    return found.select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("bigint").alias("score")
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which vectors are near copies (cosine of 0.9 or more), and the one to keep of each group."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("vector")
    )
    return near_vectors.near_vectors(vectors, threshold=0.9).withColumnRenamed("id", "vec_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact tokens of every document, and where to cut those above the limit."""
    docs = _documents(spark, folder)
    counted = token_counts.token_counts(docs, tokenizer_path(), TOKEN_LIMIT)
    return counted.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        F.col("n_fitting").alias("chars_within_limit"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes of every document."""
    mixed = mixing.mix_sources(_documents(spark, folder, "source"), MIX_WEIGHTS, 1.5, 2.0)
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in training sequences; one row for each piece."""
    packed = packing.pack_sequences(_documents(spark, folder), tokenizer_path())
    return packed.select(
        F.col("id").alias("doc_id"),
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, folder, "pages").select(
        F.col("page_id").cast("bigint").alias("id"), "url"
    )
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules).withColumnRenamed("id", "page_id")


def fit_on_labels(spark: SparkSession, folder: str) -> np.ndarray:
    """The quality model learned from the labels that are not held out."""
    labels = read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    labels = labels.select(F.col("doc_id").cast("bigint").alias("id"), F.col("quality").alias("label"))
    return quality.fit_quality(_documents(spark, folder), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a quarter of the labels is held out from training."""
    score = quality.quality_score(fit_on_labels(spark, folder), F.col("text"))
    scored = _documents(spark, folder).select(F.col("id").alias("doc_id"), score.alias("score"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.simhash_groups(_documents(spark, folder), words=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of near equal bytes and a place in it for every document."""
    placed = sharding.shard_documents(_documents(spark, folder, "source", "lang"), SHARDS)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes behind the others, per language and filter order."""
    scratch = Scratch(spark, "text-filters")
    docs = _documents(spark, folder, "lang")
    facts = scratch.store(filter_audit.text_facts(docs))
    labels = read_table(spark, folder, "labels").groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    parts = docs.select("id", F.coalesce("lang", F.lit("")).alias("part")).join(labels, "id", "left")
    audit = filter_audit.audit_filters(parts, filter_audit.failing_ids(facts, scratch))
    return audit.withColumn("filter_order", F.array_join("filter_order", ""))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's token ids lie in the corpus's token files, with their checksum.

    The files are written first, to the session's shared folder, and then read back.
    """
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), tokenizer_path(), path)
    return token_files.stored_documents(spark, path).withColumnRenamed("id", "doc_id")


def label_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every 100th row of ``vec_id, embedding, label``.

    For each of an anchor's 5 best rows of its label, the 5 best rows of other
    labels that reach 80% to 100% of its score.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("label").cast("bigint").alias("label"),
        F.col("embedding").alias("vector"),
    )
    found = hard_negatives.hard_negatives(whole_steps(rows), F.col("id") % 100 == 0)
    scores = {c: F.col(c).cast("bigint") for c in ("positive_score", "negative_score")}
    return found.withColumns(scores)
