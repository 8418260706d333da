"""Chat turns recovered from plain transcripts with a hidden Markov model.

A transcript is text in which speakers are marked in many ways, or not at
all. Each line is in a hidden state: who speaks, and whether the line begins
a turn or goes on with it. What is seen of a line is its speaker marker and a
few features of its text. Counts over labelled lines give the probabilities,
the Viterbi algorithm the most likely states, and the turns are then written
in one canonical form.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
#: Begins or goes on with a turn, for each role.
STATES = [(role, begins) for role in ROLES for begins in (True, False)]

#: Words that name a speaker before a colon, in lower case.
SPEAKERS = {
    "system": "system", "instructions": "system",
    "user": "user", "human": "user", "question": "user", "q": "user",
    "assistant": "assistant", "bot": "assistant", "ai": "assistant",
    "answer": "assistant", "a": "assistant",
}
_MARKER = re.compile(r"^\s*(?:#+ *|\[|<\|?|\*\*)?([A-Za-z]+)(?:\|?>|\]|\*\*)?\s*:\s*")
TURNS = "array<struct<role:string,text:string>>"


def marker(line: str) -> tuple[str, str]:
    """The kind of speaker marker that a line begins with, and the rest of the line."""
    found = _MARKER.match(line)
    kind = SPEAKERS.get(found[1].lower()) if found else None
    return (kind, line[found.end() :]) if kind else ("none", line)


def line_features(line: str, before: str | None) -> tuple[str, str]:
    """What the model sees of a line: its marker, and its length and surroundings."""
    kind, text = marker(line)
    length = min(int(math.log2(len(text) + 1)), 12)
    gap = "first" if before is None else "text" if before.strip() else "blank"
    return kind, f"{gap} {length} {'?' if text.rstrip().endswith('?') else '.'}"


@dataclass(frozen=True)
class TurnModel:
    """Log probabilities: first states, next states, and features by state."""

    start: np.ndarray
    move: np.ndarray
    markers: dict[str, np.ndarray]
    shapes: dict[str, np.ndarray]

    def states(self, lines: list[str]) -> list[int]:
        """The most likely states of the lines."""
        best, back = None, []
        before = None
        for line in lines:
            kind, shape = line_features(line, before)
            seen = self.markers.get(kind, 0.0) + self.shapes.get(shape, 0.0)
            if best is None:
                best = self.start + seen
            else:
                ways = best[:, None] + self.move
                back.append(ways.argmax(axis=0))
                best = ways.max(axis=0) + seen
            before = line
        if best is None:
            return []
        path = [int(best.argmax())]
        for came in reversed(back):
            path.append(int(came[path[-1]]))
        return path[::-1]

    def turns(self, transcript: str | None) -> list[dict[str, str]]:
        """The turns of a transcript: role and text without marker, empty ones left out."""
        lines = (transcript or "").split("\n")
        turns: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, self.states(lines)):
            role, begins = STATES[state]
            kind, text = marker(line)
            if begins or not turns or turns[-1][0] != role:
                turns.append((role, [text if kind == role else line]))
            else:
                turns[-1][1].append(line)
        texts = [(role, "\n".join(part).strip()) for role, part in turns]
        return [{"role": role, "text": text} for role, text in texts if text]


def _log_shares(counts: np.ndarray, axis: int | None = None) -> np.ndarray:
    counts = counts + 0.1
    return np.log(counts / counts.sum(axis=axis, keepdims=True))


def fit_turns(lines: DataFrame) -> TurnModel:
    """The model learned from ``id, line_no, line, role, begins``: labelled transcript lines.

    Lines of an unknown or null role are left out. Only counts of states and
    features, whose number is bounded, reach the driver.
    """
    seen = "struct<marker:string,shape:string>"

    @F.pandas_udf(seen)
    def of(line: pd.Series, before: pd.Series) -> pd.DataFrame:
        pairs = [line_features(a or "", b) for a, b in zip(line, before)]
        return pd.DataFrame(pairs, columns=["marker", "shape"])

    order = Window.partitionBy("id").orderBy("line_no")
    number = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")) - 1
    state = (number * 2 + F.when(F.col("begins"), 0).otherwise(1)).cast("int")
    known = lines.filter(F.col("role").isin(ROLES)).withColumn("state", state)
    known = known.select(
        "state",
        F.lag("state").over(order).alias("came"),
        of("line", F.lag("line").over(order)).alias("seen"),
    )
    counts = known.groupBy("state", "came", "seen.marker", "seen.shape").count().collect()
    size = len(STATES)
    start, move = np.zeros(size), np.zeros((size, size))
    markers: dict[str, np.ndarray] = {}
    shapes: dict[str, np.ndarray] = {}
    for r in counts:
        if r["came"] is None:
            start[r["state"]] += r["count"]
        else:
            move[r["came"], r["state"]] += r["count"]
        markers.setdefault(r["marker"], np.zeros(size))[r["state"]] += r["count"]
        shapes.setdefault(r["shape"], np.zeros(size))[r["state"]] += r["count"]

    def by_state(table: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        logs = _log_shares(np.array([*table.values()]).reshape(-1, size), axis=0)
        return dict(zip(table, logs))

    return TurnModel(_log_shares(start), _log_shares(move, axis=1), by_state(markers), by_state(shapes))


def parse_turns(model: TurnModel, transcript: Column) -> Column:
    """The turns of each transcript as an array of role and text; null has none."""

    @F.pandas_udf(TURNS)
    def parse(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(model.turns, na_action=None)

    return parse(transcript)


def render_turns(turns: Column) -> Column:
    """The canonical form: each turn between ``<|role|>`` and ``<|end|>``, one after another."""
    each = F.transform(
        turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>"))
    )
    return F.array_join(each, "\n")


def format_transcripts(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """``id, turns, chat`` for every row of ``id, transcript``.

    Null and empty transcripts have no turns and an empty chat. Rows that
    repeat are parsed each.
    """
    parsed = transcripts.select("id", parse_turns(model, F.col("transcript")).alias("turns"))
    return parsed.withColumn("chat", render_turns(F.col("turns")))
