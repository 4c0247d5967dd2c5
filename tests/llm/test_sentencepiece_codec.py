import os
import random

import pytest
import sentencepiece

from leadlens.llm.piece_scan import PieceScan, best_states
from leadlens.llm.sentencepiece_codec import decode_ids, encode_texts, read_model
from tests.llm.corpus import ODD_TEXTS, by_id, documents

TEXTS = ODD_TEXTS + [
    "two  blanks   three", " lead", "trail ", "a\n b \nc", "▁ mark ▁x", "x" * 5000, "tab\t tab", "=-=- " * 40, "😀𓀀é" * 60,
    " " * 300, "a" * 50 + " " * 70 + "b", "one long line of quite ordinary words, cut wherever it happens " * 9]


@pytest.fixture(scope="module")
def model(spark):
    return read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def unigram():
    """A small hand-made model whose pieces overlap in many ways."""
    pytest.importorskip("google.protobuf")
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.normalizer_spec.remove_extra_whitespaces = False
    proto.pieces.add(piece="<unk>", score=0, type=2)
    draw = random.Random(8)
    pieces = {*"▁abc", "▁a", "▁ab"} | {"".join(draw.choices("abc", k=draw.randint(2, 6))) for _ in range(60)}
    for piece in sorted(pieces):
        proto.pieces.add(piece=piece, score=-2 - draw.random() * 6)
    return proto.SerializeToString()


def in_parts(scan, text, size):
    """The ids of normalised text that is cut after every ``size`` characters."""
    cuts = [*range(0, max(len(text) - size, 0) + 1, size), len(text)]
    parts = list(zip(cuts, cuts[1:]))
    states = best_states([scan.matrix(text, *part) for part in parts])
    return [i for part, entry, leave in zip(parts, [0, *states], states) for i in scan.encode(text, *part, entry, leave)]


def test_ids_are_those_of_the_whole_text_and_decode_to_it(spark, model):
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = encode_texts(documents(spark, TEXTS), model, chunk_chars=7, check=True)
    got, back = by_id(encoded), by_id(decode_ids(encoded, model))
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert got[i]["ids"] == (None if text is None else whole.encode(text)), text
        assert back[i]["text"] == (None if text is None else whole.decode(whole.encode(text)))
        assert got[i]["same"] == (whole.decode(whole.encode(text or "")) == (text or ""))


def test_unigram_parts_follow_the_best_path_of_the_whole_text(unigram):
    whole, scan, draw = sentencepiece.SentencePieceProcessor(model_proto=unigram), PieceScan(unigram), random.Random(3)
    assert not scan.merges
    total = lambda ids: sum(map(whole.get_score, ids))
    clear = 0
    for _ in range(150):
        text = "".join(draw.choices("abc ", [3, 3, 3, draw.choice([0, 1])], k=draw.randint(1, 90)))
        best, second = (*whole.nbest_encode(text, nbest_size=2), None)[:2]
        for size in (scan.longest, 13, 50):
            ids = in_parts(scan, whole.normalize(text), size)
            assert total(ids) == pytest.approx(total(best)) and whole.decode(ids) == whole.decode(best)
            if second is None or total(best) - total(second) > 1e-3:  # else several encodings are equally good
                assert ids == whole.encode(text)
                clear += 1
    assert clear > 100


def test_unigram_model_with_unknown_characters(spark, unigram):
    whole = sentencepiece.SentencePieceProcessor(model_proto=unigram)
    texts = ["xyz" * 30, "abcxabc zz" * 12, "cab" * 40 + "x"]
    got = by_id(encode_texts(documents(spark, texts), unigram, chunk_chars=6))
    assert [got[i]["ids"] for i in range(3)] == [whole.encode(text) for text in texts]


def test_repeated_rows_are_encoded_each(spark, model):
    docs = documents(spark, ["the same giant text " * 20]).selectExpr("null AS doc_id", "text", "1 AS ids", "2 AS row")
    encoded = encode_texts(docs.union(docs), model, chunk_chars=50).collect()
    assert len(encoded) == 2 and encoded[0] == encoded[1] and encoded[0]["id"] is None


def test_empty_table(spark, model):
    assert encode_texts(documents(spark, []), model).count() == 0
