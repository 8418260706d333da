"""The filter audit against one that walks every document through every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from plantline.llm import queries
from plantline.llm.filter_audit import audit_filters

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string"
LABELS = "doc_id bigint, quality int, toxic int"
COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def failures(docs: list[tuple]) -> list[set[str]]:
    first = {}
    for doc_id, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    found = []
    for doc_id, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id > first[text],
        }
        found.append({name for name, failed in checks.items() if failed})
    return found


def walked(docs: list[tuple], labels: dict[int, tuple], names: str = "ABCDE") -> dict[tuple, tuple]:
    fails = failures(docs)
    parts = [doc[2] or "" for doc in docs]
    out, removals = {}, Counter()
    for order in map("".join, permutations(names)):
        kept = list(range(len(docs)))
        for step, name in enumerate(order, start=1):
            removed = [i for i in kept if name in fails[i]]
            stay = [i for i in kept if name not in fails[i]]
            for part in set(parts):
                of = [i for i in removed if parts[i] == part]
                failing = [i for i, p in enumerate(parts) if p == part and name in fails[i]]
                marks = [labels.get(docs[i][0], (None, None)) for i in of]
                out[part, order, step] = (
                    sum(parts[i] == part for i in stay),
                    len(of),
                    len(failing) - len(of),
                    sum(fails[i] == {name} for i in failing),
                    sum(q == 1 for q, _ in marks),
                    sum(t == 1 for _, t in marks),
                )
                removals[part, name] += len(of)
            kept = stay
    return {(p, o, s): (*row, removals[p, o[s - 1]]) for (p, o, s), row in out.items()}


def stored(spark, folder, docs: list[tuple], labels: dict[int, tuple]) -> str:
    spark.createDataFrame([(*d, "x", 1, "clash") for d in docs], DOCS).write.parquet(f"{folder}/documents.parquet")
    rows = [(i, *marks) for i, marks in labels.items()]
    spark.createDataFrame(rows, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def audited(spark, folder: str) -> dict[tuple, tuple]:
    rows = queries.filter_interactions(spark, folder).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in [*COLUMNS, "shapley"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_every_step_of_every_order(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(250))
    docs = [
        (1, long, "en"),
        (2, long, "en"),  # a copy, in part good and toxic
        (3, long, "de"),  # a copy of a text in another part
        (4, long + " #", "en"),
        (5, "same " * 300, None),
        (6, "SAME " * 300, ""),
        (7, None, "en"),
        (8, "", "en"),
        (9, " é A|\x1c", "de"),  # neither a no-break space nor a separator ends a word
        (10, "SAME " * 300, "de"),
        (11, (long + "\n") * 200, "de"),
    ]
    labels = {1: (1, 0), 2: (1, 1), 3: (None, 1), 6: (0, 1), 7: (1, None), 99: (1, 1)}
    found = audited(spark, stored(spark, tmp_path, docs, labels))
    assert found == walked(docs, labels)
    assert len(found) == 3 * 120 * 5


def test_given_documents(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    assert audited(spark, small_dir) == walked(docs, labels)


def test_no_documents(spark, tmp_path):
    assert audited(spark, stored(spark, tmp_path, [], {})) == {}


@pytest.mark.parametrize("copies", [1, 3])
def test_repeated_and_missing_ids(spark, copies):
    rows = [(1, "p", True, None)] * copies + [(None, "p", None, True)] * copies
    docs = spark.createDataFrame(rows, "id bigint, part string, good boolean, toxic boolean")
    ids = spark.createDataFrame([(1,), (1,), (None,)], "id bigint")
    none = ids.filter("id = 5")
    found = {(tuple(r.filter_order), r.step): r for r in audit_filters(docs, {"x": ids, "y": none}).collect()}
    assert len(found) == 4
    first = found[("x", "y"), 1]
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (copies, copies, copies, 0)
    assert found[("y", "x"), 2].shapley == 2 * copies
