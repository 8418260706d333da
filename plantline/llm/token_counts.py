"""Exact token counts at every prefix of a text, by dynamic programming.

A BPE encoding is the only sequence of tokens in which every two neighbours,
encoded together, stay as they are. The encoding of a prefix therefore ends
in the one token that fits the encoding of what stands before it, and its
length is the length found there plus one. One pass gives the count at every
prefix, so "how many tokens are the first n characters" and "where does a
budget of n tokens end" need no further encoding.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.words import Remembered, load_tokenizer, special_texts, split_pieces, split_words

_END = "</w>"
# A character with its accents or vowel signs, which may be joined into one; or white space.
_CHARACTER = regex.compile(r"\p{White_Space}+|\P{White_Space}[\p{M}\u1160-\u11ff]*")
# English short forms that the tokenizer takes as words of their own.
_SHORT_FORM = re.compile("'(?:s|t|re|ve|m|ll|d)")


class PrefixCounter:
    """Token counts of prefixes for a BPE vocabulary whose words end in a marker."""

    def __init__(self, path: str):
        self._tokenizer = load_tokenizer(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self._ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        self._special = special_texts(self._tokenizer)
        vocab = model["vocab"]
        self._texts = {i: t for t, i in vocab.items()}
        # For each start of a token: the token it is inside a word, and at a word's end.
        self._starts: dict[str, tuple[int | None, int | None]] = {}
        for token in vocab:
            text = token.removesuffix(_END)
            for n in range(1, len(text) + 1):
                if (start := text[:n]) not in self._starts:
                    self._starts[start] = (vocab.get(start), vocab.get(start + _END))
        self._fits: dict[tuple[int, int], bool] = {}
        self._words = Remembered(self._count_word)
        self.pieces = Remembered(self._count_piece)
        self._forms = Remembered(self._tokenizer.normalizer.normalize_str)

    def _symbols(self, token: int) -> list[str]:
        text = self._texts[token]
        if text.endswith(_END):
            text = text[: -len(_END)]
            return [*text[:-1], text[-1] + _END]
        return [*text]

    def _merged(self, symbols: list[str]) -> list[str]:
        """The symbols after all merges, lowest rank first."""
        none = len(self._ranks)
        while len(symbols) > 1:
            ranks = [self._ranks.get(pair, none) for pair in zip(symbols, symbols[1:])]
            low = min(ranks)
            if low == none:
                break
            at = ranks.index(low)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _fit(self, before: int, token: int) -> bool:
        """Whether ``token`` stays whole after ``before`` (-1: at the start)."""
        key = (before, token)
        known = self._fits.get(key)
        if known is None:
            tokens = [token] if before < 0 else [before, token]
            symbols = [s for t in tokens for s in self._symbols(t)]
            known = self._merged(symbols) == [self._texts[t] for t in tokens]
            if len(self._fits) > 4_000_000:
                self._fits.clear()
            self._fits[key] = known
        return known

    def _count_word(self, word: str) -> tuple[int, ...]:
        """Tokens of each prefix of a word in byte symbols, as if it ended there."""
        known, fits, fit = self._starts.get, self._fits.get, self._fit
        size = len(word)
        # Of each prefix, if the word went on: its last token and its tokens.
        last, count = [-1] + [None] * size, [0] * (size + 1)
        whole = [0] * (size + 1)
        for start in range(size):
            before, so_far = last[start], count[start] + 1
            for end in range(start + 1, size + 1):
                found = known(word[start:end])
                if found is None:
                    break
                inside, ending = found
                if inside is not None and last[end] is None:
                    whole_pair = fits((before, inside))
                    if fit(before, inside) if whole_pair is None else whole_pair:
                        last[end], count[end] = inside, so_far
                if ending is not None and not whole[end]:
                    whole_pair = fits((before, ending))
                    if fit(before, ending) if whole_pair is None else whole_pair:
                        whole[end] = so_far
        return tuple(whole)

    def _count_piece(self, piece: str) -> int:
        """Tokens of a piece without white space; a special token's text counts as one."""
        if self._special.search(piece):
            parts = self._special.split(piece)
            return len(parts) - 1 + sum(self.pieces[p] for p in parts if p)
        return sum(self._words[word][-1] for word in split_words(self._tokenizer, piece))

    def _plain_cuts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """``_cuts`` of a piece in which no special token's text is complete."""
        if text.isascii():
            ends, normal = np.arange(len(text) + 1), text.lower()
            at = byte_ends = ends
        else:
            characters = _CHARACTER.findall(text)
            forms = [self._forms[c] for c in characters]
            ends = np.cumsum([0, *map(len, characters)])
            at, normal = np.cumsum([0, *map(len, forms)]), "".join(forms)
            byte_ends = np.cumsum([0, *(len(c.encode()) for c in normal)])
        counts, total, done = np.zeros(len(normal) + 1, "int64"), 0, 0
        for word, (start, stop) in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal):
            counts[done : start + 1] = total
            known = self._words[word]
            if stop == start + 1:
                counts[stop] = total + known[-1]
            elif _SHORT_FORM.fullmatch(word):
                # Cut short, it is a mark and letters.
                for n in range(start + 1, stop):
                    counts[n] = total + self._count_piece(normal[start:n])
                counts[stop] = total + known[-1]
            else:
                inside = byte_ends[start + 1 : stop + 1] - byte_ends[start]
                counts[start + 1 : stop + 1] = total + np.array(known)[inside]
            total, done = total + known[-1], stop
        counts[done:] = total
        return ends, counts[at]

    def _cuts(self, piece: str) -> tuple[np.ndarray, np.ndarray]:
        """Where a piece may be cut, and the tokens before each such place.

        A piece may be cut behind every character, but not between it and its
        accents. The time grows with the piece's length, whatever it holds.
        """
        places, counts, first, total = [], [], 0, 0
        for found in self._special.finditer(piece):
            # Up to its last character, a special token's text is ordinary text.
            ends, inside = self._plain_cuts(piece[first : found.end() - 1])
            places.append(first + ends)
            counts.append(total + inside)
            before = self.pieces[piece[first : found.start()]] if found.start() > first else 0
            first, total = found.end(), total + before + 1
        ends, inside = self._plain_cuts(piece[first:])
        return np.concatenate([*places, first + ends]), np.concatenate([*counts, total + inside])

    def _piece_prefixes(self, piece: str) -> np.ndarray:
        """Tokens of every prefix of a piece, the empty one included."""
        counts = np.full(len(piece) + 1, -1)
        places, known = self._cuts(piece)
        counts[places] = known
        # A character without its last accents is another character.
        for n in np.flatnonzero(counts < 0):
            counts[n] = self._count_piece(piece[:n])
        return counts

    def prefix_counts(self, text: str) -> np.ndarray:
        """``counts[n]``: the tokens of ``text[:n]``, for every n up to the text's length."""
        counts, at, total = np.zeros(len(text) + 1, "int64"), 0, 0
        for piece in split_pieces(text):
            start = text.index(piece, at)
            counts[at : start + 1] = total
            at = start + len(piece)
            inside = self._piece_prefixes(piece)
            counts[start : at + 1] = total + inside
            total += int(inside[-1])
        counts[at:] = total
        return counts

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        return sum(map(self.pieces.__getitem__, split_pieces(text)))

    def fitting(self, text: str, budget: int) -> int:
        """Characters of the longest prefix that ends in a token and fits ``budget``."""
        at = total = 0
        for piece in split_pieces(text):
            start = text.index(piece, at)
            if total + self.pieces[piece] > budget:
                places, counts = self._cuts(piece)
                fits = places[np.flatnonzero(total + counts <= budget)[-1]]
                return start + int(fits) if fits else at
            at, total = start + len(piece), total + self.pieces[piece]
        return len(text)


_COUNTERS: dict[str, PrefixCounter] = {}


def counter(path: str) -> PrefixCounter:
    """The counter for the tokenizer at ``path``, made once in each Python process."""
    if path not in _COUNTERS:
        _COUNTERS[path] = PrefixCounter(path)
    return _COUNTERS[path]


def _counted(path: str, budget: int):
    @F.pandas_udf("n_tokens bigint, n_fitting bigint")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = counter(path)
        for batch in texts:
            texts_ = [t or "" for t in batch]
            counts = [tokens.count(t) for t in texts_]
            fitting = [
                len(t) if n <= budget else tokens.fitting(t, budget)
                for t, n in zip(texts_, counts)
            ]
            yield pd.DataFrame({"n_tokens": counts, "n_fitting": fitting}, dtype="int64")

    return of


def token_counts(docs: DataFrame, tokenizer_file: str, budget: int = 2_048) -> DataFrame:
    """``id, n_bytes, n_tokens, n_fitting`` for every row of ``id, text``.

    ``n_tokens`` is the length of the tokenizer's own encoding of the whole
    text, without added tokens. ``n_fitting`` is how many characters fit
    ``budget`` tokens: the text's length, or where to cut it. Null texts count
    as empty. Nothing is shuffled; repeated rows are counted each.
    """
    counted = docs.select(
        "id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        _counted(tokenizer_file, budget)("text").alias("counted"),
    )
    return counted.select("id", "n_bytes", "counted.*")
