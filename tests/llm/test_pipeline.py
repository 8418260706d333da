"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from plantline.llm import queries
from plantline.llm.mixing import BLOCK_WORDS, mix_sources

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _text(name, words=60):
    return " ".join(f"{name}{n}" for n in range(words))


def _docs(spark, rows):
    """Documents of ``(doc_id, text, source)``, dealt over several partitions."""
    full = [(i, text, "en", source, len(text)) for i, text, source in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(5)


def test_one_row_stays_of_a_repeated_id(spark):
    # Invented texts: 1 was stored 300 times, 2 with two texts, 3 copies 1, two have no id.
    rows = [(1, _text("a"), "s")] * 300 + [(2, _text("c"), "s"), (2, _text("b"), "s")]
    rows += [(3, _text("a"), "s"), (4, _text("d"), "s")] + [(None, _text("e"), "s")] * 2
    got = corpus_pipeline.drop_near_copies(spark, _docs(spark, rows), "")
    assert got.columns == _docs(spark, rows).columns
    expected = [(1, _text("a")), (2, _text("b")), (4, _text("d")), *[(None, _text("e"))] * 2]
    assert Counter((r["doc_id"], r["text"]) for r in got.collect()) == Counter(expected)


def test_mix_takes_rows_without_an_id(spark):
    # Invented texts: half of the rows have no id, and one id stands for four texts.
    rows = [(n if n % 2 else None, _text(f"t{n}x", 40 + n), f"s{n % 3}") for n in range(120)]
    rows += [(1000, _text(f"r{n}x", 50 + n), "s0") for n in range(4)]
    docs = _docs(spark, rows)
    got = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    plain = docs.selectExpr("monotonically_increasing_id() id", "source", "text")
    targets = {r["source"]: r["target"] for r in mix_sources(plain, queries.MIX_WEIGHTS).collect()}
    words = Counter()
    for row in got:
        words[row["source"]] += len(row["text"].split())
        assert any(row["doc_id"] == i and text.startswith(row["text"]) for i, text, _ in rows)
    for source, target in targets.items():
        assert abs(words[source] - target) <= 2 * BLOCK_WORDS


def test_mix_keeps_columns_of_any_name(spark):
    # Invented texts; the further columns are named like those the mix works with.
    rows = [(n, _text(f"t{n}x"), f"s{n % 3}") for n in range(30)]
    docs = _docs(spark, rows).selectExpr(
        "*", "doc_id + 1 size", "doc_id + 2 row", "doc_id + 3 words", "doc_id + 4 taken", "'d' doc"
    )
    got = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert got.schema.names == docs.schema.names
    taken = got.collect()
    assert taken
    for r in taken:
        assert [r["size"], r["row"], r["words"], r["taken"]] == [r["doc_id"] + n for n in (1, 2, 3, 4)]
        assert r["doc"] == "d" and r["n_chars"] == len(r["text"])


def test_stages_take_empty_tables(spark):
    none = _docs(spark, [(1, "a", "s")]).limit(0)
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.mix_to_weights):
        got = stage(spark, none, "")
        assert got.columns == none.columns and got.count() == 0
    assert corpus_pipeline.pack_documents(spark, none, "").count() == 0
