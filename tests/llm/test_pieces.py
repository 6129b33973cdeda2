import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from scoreflow.llm.jobs import piece_digests
from scoreflow.llm.pieces import Encoder, encoded, model_path

TEXTS = ["", " ", "  two  spaces ", "▁x", "a▁b ▁", "é　ß\n\n x\t", "日本語 テスト 🙂🙂 <s> </s> <unk> <0x41>", "x" * 5000, " " * 300 + "y",
         "\x00a", "a\r\nb", "ﬁ ＡＢＣ  ㌔ ①", "é É ½ …", "The cat, the CAT; the cat."]


def normalising_model(rule, extra):
    """The model with another public normalisation rule in place of its own."""
    with open(model_path(), "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    other = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(other.serialized_model_proto()).normalizer_spec)
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.escape_whitespaces = True
    model.normalizer_spec.remove_extra_whitespaces = extra
    return model


@pytest.mark.parametrize("rule, extra", [("identity", False), ("nmt_nfkc", True), ("nmt_nfkc", False), ("nfkc_cf", True)])
@pytest.mark.parametrize("fallback", [True, False])
def test_ids_and_spans_are_those_of_the_library(rule, extra, fallback):
    model = normalising_model(rule, extra)
    if not fallback:  # unknown characters then have one id for all
        model.trainer_spec.byte_fallback = False
        for piece in model.pieces:
            if piece.type == piece.BYTE:
                piece.type = piece.UNUSED
    encoder = Encoder.of_model(model.SerializeToString())
    for text, (ids, begins, ends) in zip(TEXTS, encoder.encode([t.encode() for t in TEXTS])):
        expected = encoder.library.encode(text, return_type="proto").pieces
        assert ids.tolist() == encoder.library.encode(text, add_bos=True, add_eos=True)
        assert list(zip(begins[1:-1].tolist(), ends[1:-1].tolist())) == [(p.begin, p.end) for p in expected], text


def test_encoded_rows(spark):
    rows = [*enumerate(TEXTS), (None, None)]
    df = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 AS pieces")
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    got = encoded(df).collect()
    assert len(got) == len(rows)
    for r in got:
        text = dict(rows)[r["id"]] or ""
        assert r["pieces"] == library.encode(text, add_bos=True, add_eos=True) and r["decoded"] == library.decode(r["pieces"])
        assert r["begins"][1:] == r["ends"][:-1] and r["ends"][-1] == len(text.encode())
    assert encoded(df.where("false")).count() == 0


def test_digests_of_documents(spark, small_dir):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    for r in piece_digests(spark, small_dir).collect():
        ids = library.encode(docs.pop(r["doc_id"]), add_bos=True, add_eos=True)
        assert r["n_tokens"] == len(ids) and r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert not docs
