"""SentencePiece encoding against the library, also with a character map."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_file

from lastro.llm import pieces

ODD = ["", " ", "  a  ", "▁", "a" * 500, "\n\n1 2", "ﬁve½ ¨ Å x²", "日本 𝔘\x00", "<0x41> <s>"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ODD + ["".join(rng.choice("ab e\n\té日本▁  <0x41>½ Å.") for _ in range(rng.randint(0, 40))) for _ in range(400)]


@pytest.fixture(scope="module", params=["plain", "nmt_nfkc"])
def model(request, tmp_path_factory):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = pieces.default_model()
    if request.param == "plain":
        return path
    model = model_file.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    rules = model_file.ModelProto()
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=request.param).serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path_factory.mktemp("model") / "mapped.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_ids_places_and_decoded_text_match_the_library(texts, model):
    library, codec = sentencepiece.SentencePieceProcessor(model_file=model), pieces.Codec(model)
    for text, (packed, bounds) in zip(texts, codec.encode(texts)):
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert codec.decode(packed) == library.decode(ids)
        if text:
            bounds = np.frombuffer(bounds, "<u4").tolist()
            proto = library.encode(text, return_type="proto")
            assert list(zip(bounds[1:-2], bounds[2:-1])) == [(p.begin, p.end) for p in proto.pieces]


def test_bytes_that_form_no_character(model):
    library, codec = sentencepiece.SentencePieceProcessor(model_file=model), pieces.Codec(model)
    for ids in [[], [200], [230, 131, 300], [0, 262], [1, 262, 2], [195 + 3, 169 + 3, 262]]:
        assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_encoded_table(spark, texts, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = [(i, t, "x", 7) for i, t in enumerate([*texts[:40], None, texts[9]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Decoded string, kept int")
    out = pieces.encoded_texts(docs, model)
    assert out.columns == ["doc_id", "kept", "token_ids", "token_bounds", "decoded"]
    got = {r.doc_id: (r.kept, np.frombuffer(r.token_ids, "<u4").tolist()) for r in out.collect()}
    assert got == {i: (7, library.encode(t or "", add_bos=True, add_eos=True)) for i, t, _, _ in rows}
    assert pieces.encoded_texts(docs.limit(0), model).count() == 0
