"""Piece ids against the sentencepiece library, which defines them."""

import hashlib
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from starling.llm import pieces

# Invented text: nulls, runs of spaces, characters without a piece, control characters, long words.
TEXTS = [None, "", " ", "  a  b ", "Hello <s> there\n\n\tyou", "▁already ▁▁ marked", "漢字と仮名 ① 😀 ﬁ", "\x00nul", "x" * 5000, " " * 700, "ab" * 4000 + " end", "word " * 20000]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=pieces.model_file())


def test_random_text_equals_library(library):
    rng = random.Random(5)
    parts = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000, 7)]
    letters = "      aeiouthnrst.,\n▁é日😀①"
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)] + ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(4000)]
    encoder = pieces.PieceEncoder(pieces.model_file())
    found = encoder.encode([*texts, *TEXTS])
    for text, ids in zip([*texts, *TEXTS], found):
        wanted = library.encode(text or "", add_bos=True, add_eos=True)
        assert ids.tolist() == wanted, repr(text)
        assert encoder.decode(ids) == library.decode(wanted)


def test_decoding_bytes_that_are_no_text(library):
    ids = np.array([1, 3 + 0xE2, 3 + 0x41, 2])
    assert pieces.encoder(pieces.model_file()).decode(ids) == library.decode(ids.tolist())


def test_round_trips(spark, library):
    rows = [(i, t, "also here") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "repeated")]
    got = pieces.round_trip_digests(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = library.encode(TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert pieces.round_trip_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
