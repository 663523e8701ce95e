"""Pieces, their places and decoded texts against the sentencepiece library itself."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tabprep.llm.pieces import Normaliser, codec, encode_pieces, piece_report
from tabprep.llm.rolling import blocks

ODD_TEXTS = [None, "", " ", "  a  b ", "▁x ▁", "a\0b", "\n x\t\r", "é" * 50, "漢字 \U0001f600\U0001f469‍\U0001f4bb", "<s> </s> <unk> <0x41>", "x" * 5000, " " * 999, "é ﬁ １２ Ⅷ"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equals_library(spark, sf001, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = {r.doc_id: r for r in encode_pieces(docs, model).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode(text or "")
        assert rows[i].ids == want
        assert rows[i].decoded == library.decode(want)
        data, begin = (text or "").encode(), 0
        for piece, end in zip(want, rows[i].ends, strict=True):
            if not library.is_byte(piece) and begin:
                assert data[begin:end].decode().replace(" ", "▁") == library.id_to_piece(piece)
            begin = end
        assert begin == len(data)


def test_report_has_every_row(spark, sf001):
    rows = piece_report(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert piece_report(spark, sf001).where("n_tokens = 0 and n_bytes > 0").count() == 0


def test_report_of_missing_and_empty_texts(spark, tmp_path):
    spark.createDataFrame([(1, None), (2, ""), (3, "a")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: (r.n_tokens, r.n_bytes) for r in piece_report(spark, str(tmp_path)).collect()}
    assert rows == {1: (0, 0), 2: (0, 0), 3: (1, 1)}


def test_empty_table(spark, model):
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
def test_character_map(rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=False, remove_extra_whitespaces=True)
    own = Normaliser(library.serialized_model_proto())
    for text in ODD_TEXTS[1:]:
        got, source = own(text.encode())
        assert got.decode() == library.normalize(text)
        assert len(source) == len(got) + 1 and (np.diff(source) >= 0).all() and source[-1] <= len(text.encode())


def test_blocks_cover_all_texts():
    texts = pa.array(["ab", None, "", "c" * 50, "d"])
    got = [data[a:b].tobytes().decode() for _, data, at in blocks(texts.slice(1), 10) for a, b in zip(at[:-1], at[1:])]
    assert got == ["", "", "c" * 50, "d"]
    assert codec.cache_info().maxsize == 2
