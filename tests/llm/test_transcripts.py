"""Chat turns from invented transcripts, some of them without speaker markers."""

from __future__ import annotations

from pyspark.sql import functions as F

from plantline.llm.transcripts import fit_turns, format_transcripts

QUESTIONS = ["How far is it?", "And by bus?", "Is it open today?"]
ANSWER = "It is about nine kilometres if you take the road along the river.\nAllow half an hour."
MARKS = [("User: ", "Assistant: "), ("Q: ", "A: "), ("### Human: ", "### AI: "), ("", "")]


def _lines(number, marks):
    lines = []
    for question in QUESTIONS[: 1 + number % 3]:
        lines += [(marks[0] + question, "user", True)]
        first, second = ANSWER.split("\n")
        lines += [(marks[1] + first, "assistant", True), (second, "assistant", False)]
    return [(number, n, *line) for n, line in enumerate(lines)]


def test_roles_are_recovered(spark):
    known = [row for n in range(40) for row in _lines(n, MARKS[n % 4])]
    model = fit_turns(
        spark.createDataFrame(known, "id int, line_no int, line string, role string, begins boolean")
    )
    texts = ["\n".join(row[2] for row in _lines(n, MARKS[n % 4])) for n in range(12)]
    rows = [(n, text) for n, text in enumerate([*texts, None, "", "\n\n"])]
    got = format_transcripts(spark.createDataFrame(rows, "id int, transcript string"), model)
    got = {r["id"]: r for r in got.orderBy(F.col("id")).collect()}
    for n in range(12):
        want = [x for q in QUESTIONS[: 1 + n % 3] for x in (("user", q), ("assistant", ANSWER))]
        assert [(t["role"], t["text"]) for t in got[n]["turns"]] == want
        assert got[n]["chat"].count("<|assistant|>\n") == 1 + n % 3
    assert [(got[n]["turns"], got[n]["chat"]) for n in (12, 13, 14)] == [([], "")] * 3
