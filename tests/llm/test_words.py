from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from plantline.llm.packing import encoder, text_encoder
from plantline.llm.words import load_tokenizer, split_pieces, tokenizer_path

LATIN = st.text(st.one_of(st.sampled_from("'stremvldSTx.9 "), st.characters(max_codepoint=0x17F)), max_size=30)


@settings(max_examples=3_000, deadline=None)
@given(st.one_of(LATIN, st.text(max_size=20)))
def test_pieces_give_the_tokenizers_own_ids(text):
    ids = load_tokenizer(tokenizer_path()).encode(text, add_special_tokens=False).ids
    found = b"".join(encoder(tokenizer_path())[piece] for piece in split_pieces(text))
    assert found == b"".join(i.to_bytes(4, "little") for i in ids)


@settings(max_examples=3_000, deadline=None)
@given(st.lists(st.one_of(LATIN, st.text(max_size=5), st.sampled_from([*"\t\n\v\f\r\x1c", "<|endoftext|>"]))).map("".join))
def test_whole_texts_give_the_tokenizers_own_ids(text):
    ids = load_tokenizer(tokenizer_path()).encode(text, add_special_tokens=False).ids
    assert text_encoder(tokenizer_path())(text) == b"".join(i.to_bytes(4, "little") for i in ids)
