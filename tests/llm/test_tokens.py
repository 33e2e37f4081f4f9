"""Byte pairs and token files against the tokenizers library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from cadenza.llm import byte_pairs, token_files

ODD = ["", " ", "a  b", "a   b", "x \n y", "tail \n ", "\t\tin", "it's we'LL", "naïve café", "é", "日本語 テスト",
       "🙂 ok", "<|endoftext|>", "a<|endoftext|> b", "\x1c\x85　z", "İstanbul ΣΑΣ", "ab" * 3000, "1234 5,6.7", "don't\r\nstop"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(len(ODD), None, "x"), (len(ODD) + 1, ODD[7], None)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string")


def wanted(name, text):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids


def test_byte_pairs_equal_the_library_and_decode_back(docs):
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in byte_pairs.decode_tokens(byte_pairs.encode_texts(docs)).collect():
        assert np.frombuffer(row["tokens"], "<u4").tolist() == wanted("byte_bpe_50k.json", text[row["doc_id"]])
        assert row["text"] == text[row["doc_id"]]


def test_token_files_return_every_id_in_order(spark, docs, tmp_path):
    text, before = {r["doc_id"]: r["text"] for r in docs.collect()}, 0
    token_files.write_token_files(token_files.tokenize(docs), str(tmp_path / "t"))
    found = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    assert len(found) == len(text)
    for row in found:
        ids = wanted("word_bpe_49k.json", text[row["doc_id"]]) + [1]
        assert (row["start"], np.frombuffer(row["tokens"], "<u4").tolist()) == (before, ids)
        before += len(ids)


def test_token_files_of_no_documents(spark, docs, tmp_path):
    token_files.write_token_files(token_files.tokenize(docs.limit(0)), str(tmp_path / "t"))
    assert token_files.read_token_files(spark, str(tmp_path / "t")).count() == 0


@pytest.mark.parametrize("counts", [[5], [0, 3, 0, 1], [2 ** k for k in range(30)], [1] * 300])
def test_codes_are_complete_and_short(counts):
    lengths = token_files.code_lengths(np.array(counts), 12)
    assert lengths.max() <= 12
    ids = np.tile(np.flatnonzero(counts), 40)
    code = token_files.Code(lengths)
    coded, offsets = code.encode(ids)
    assert (code.decode(coded, offsets, len(ids)) == ids).all()
