"""Token counts of texts without white space, which are one piece to the tokenizer."""

from __future__ import annotations

import base64

import numpy as np
import pytest

from plantline.llm import token_counts
from plantline.llm.words import load_tokenizer, tokenizer_path

RANDOM = np.random.default_rng(4)
# Made-up texts: nothing in them means anything.
LONG = {
    "kana and kanji": "".join(map(chr, np.where(RANDOM.random(100_000) < 0.6, RANDOM.integers(0x3041, 0x3097, 100_000), RANDOM.integers(0x4E00, 0x6000, 100_000)))),
    "digits": "".join(map(str, RANDOM.integers(0, 10, 100_000))),
    "base64": base64.b64encode(RANDOM.bytes(75_000)).decode(),
    "code": "if(x){y['z']+=1;}//it's" * 4_500,
    "one letter": "x" * 100_000,
    "separate accents": "éäṓ" * 12_000,
}


def tokens(text: str) -> int:
    return len(load_tokenizer(tokenizer_path()).encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", LONG)
def test_long_pieces(name):
    text, counter = LONG[name], token_counts.counter(tokenizer_path())
    assert counter.count(text) == tokens(text)
    for budget in (100, 2_048):
        cut = counter.fitting(text, budget)
        assert tokens(text[:cut]) <= budget < min(tokens(text[: cut + n]) for n in range(4, 40))


@pytest.mark.parametrize(
    "text",
    [
        "don't'll've!!'s'x'",
        "́ạ̈b   c각İ'́s",
        "がぎく<|endoftext|>'<|startoftext|><|endof<|endoftext|>",
        "<|endoftext|",
    ],
)
def test_every_prefix_of_a_piece(text):
    counts = token_counts.counter(tokenizer_path()).prefix_counts(text)
    assert counts.tolist() == [tokens(text[:n]) for n in range(len(text) + 1)]
