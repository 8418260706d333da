from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantline.llm import token_files
from plantline.llm.token_files import TokenCodes, stored_documents, tokens_between, write_token_files
from plantline.llm.words import load_tokenizer, tokenizer_path

ids_of_any_size = st.lists(st.one_of(st.integers(0, 255), st.integers(0, 2**16), st.integers(0, 2**32 - 1)), max_size=2_000)


@settings(max_examples=60, deadline=None)
@given(ids_of_any_size, st.data())
def test_codes_give_back_any_id_and_any_range(ids, data):
    stored = pa.array([TokenCodes.of(np.array(ids, "uint32")).to_rows()], pa.list_(token_files._LEVEL))
    codes = TokenCodes.from_rows(stored[0])
    assert codes.read(0, len(ids)).tolist() == ids
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert codes.read(start, stop).tolist() == ids[start:stop]
    for at in range(start, min(stop, start + 20)):
        assert codes[at] == ids[at]


def test_small_ids_take_one_byte_and_a_bit():
    rows = TokenCodes.of(np.full(512_000, 200, "uint32")).to_rows()
    assert len(rows) == 1
    assert sum(map(len, rows[0].values())) < 512_000 * 1.14


def encoded(text: str | None) -> list[int]:
    return load_tokenizer(tokenizer_path()).encode(text or "", add_special_tokens=False).ids + [token_files.END_TOKEN]


@pytest.mark.parametrize("segment", [7, 1 << 20])
def test_files_hold_every_document_in_order(spark, tmp_path, segment):
    texts = [None, "", "two words", "日本語のテキスト 😀", "x" * 3_000, "<|endoftext|> a<|endoftext|>b", "word " * 20_000]
    docs = [(7 * i % 50, texts[i % len(texts)], "extra") for i in range(50)]
    frame = spark.createDataFrame(docs, "id bigint, text string, start string").repartition(5)
    write_token_files(frame, tokenizer_path(), str(tmp_path / "ids"), segment)
    rows = {r.id: r for r in stored_documents(spark, str(tmp_path / "ids")).collect()}
    everything: list[int] = []
    for id_, text, _ in sorted(docs):
        ids = encoded(text)
        row = rows[id_]
        assert (row.start, row.n_tokens) == (len(everything), len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        everything += ids
    assert len(rows) == len(docs)
    for start, stop in [(0, 5), (1_000, 41_000), (len(everything) - 3, len(everything) + 9), (5, 5)]:
        cut = sorted(tokens_between(spark, str(tmp_path / "ids"), start, stop).collect())
        assert [i for row in cut for i in row.ids] == everything[start:stop]


def test_missing_and_repeated_ids(spark, tmp_path):
    docs = [(None, "b"), (3, "a"), (3, "a"), (3, "c d"), (1, None), (None, None)]
    write_token_files(spark.createDataFrame(docs, "id bigint, text string"), tokenizer_path(), str(tmp_path / "ids"))
    rows = sorted(stored_documents(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == [None, None, 1, 3, 3, 3]
    assert [r.start for r in rows[1:]] == np.cumsum([r.n_tokens for r in rows])[:-1].tolist()


def test_no_documents(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "id bigint, text string"), tokenizer_path(), str(tmp_path / "ids"))
    assert stored_documents(spark, str(tmp_path / "ids")).collect() == []
    assert tokens_between(spark, str(tmp_path / "ids"), 0, 10).collect() == []
