"""Piece ids against the sentencepiece library, and the way back to the text."""

import os
import random

import pytest
import sentencepiece

from demandtree.llm import sentencepiece_codec
from demandtree.llm.sentencepiece_codec import Codec, decode_tokens, encode_texts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="no model file in TOKENIZER_DIR")
ODD = ["", " ", "a", "  a  b ", "a\nb\tc", "\n\n x", "héé ﬁ ™  x", "<s>x</s>", "\x00a", "\U0001f600 ok\U0001f600\U0001f601",
       "password=e3b3ed3cc8548923d6", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "x" * 3000, " " * 50 + "y", "1234567890" * 9]


def texts():
    rng = random.Random(4)
    letters = "abcdeinorst  .,ABCéß中文\n"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(1500)]


def test_same_ids_as_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text, ids in zip(texts(), Codec(MODEL).encode(texts())):
        assert ids.tolist() == library.encode(text), text


def test_remembered_pairs_that_share_a_slot_do_not_mix(monkeypatch):
    monkeypatch.setattr(sentencepiece_codec, "REMEMBERED_PAIRS", 7)
    test_same_ids_as_the_library()


def test_round_trip(spark):
    rows = [(i, text, 1) for i, text in enumerate([*texts(), None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    back = decode_tokens(encode_texts(docs, MODEL), MODEL)
    assert back.columns == [*docs.columns, "token_ids", "decoded"]
    assert all(row.decoded == row.text for row in back.collect())
    assert decode_tokens(encode_texts(docs.limit(0), MODEL), MODEL).collect() == []


def test_unigram_takes_the_best_sum():
    codec = Codec(MODEL)
    codec.unigram = True
    codec.words.clear()
    for text in ["there", "internationally", "sst tt"]:
        (ids,) = codec.encode([text])
        word = "▁" + text.replace(" ", "▁")
        best = [0.0] + [-1e9] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = max(best[start] + codec.scores[codec.plain[word[start:end]]]
                            for start in range(end) if word[start:end] in codec.plain)
        assert codec.scores[ids].sum() == best[-1]


def test_part_of_a_text_keeps_its_first_letter():
    codec = Codec(MODEL)
    (ids,) = codec.encode(["reading cat"])
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for start in range(len(ids)):
        assert codec.decode(ids[start:]) == library.decode(ids[start:].tolist())
