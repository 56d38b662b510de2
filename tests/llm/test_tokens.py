"""Token ids, digests, length histogram, archives and packing against the tokenizers library."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starling.llm import archive, codec, lengths, packing, range_coder
from starling.llm.store import new_folder
from starling.llm.tokens import encoder, tokenizer_file

DOCS = "doc_id long, text string, ids string, length long"

# Invented rows: nulls, empty and very long texts, repeats, special-token strings, mixed scripts.
TEXTS = [
    None,
    "",
    "  \n\t ",
    "It's a test, isn't it? WE'VE seen 123 of them!!",
    "It's a test, isn't it? WE'VE seen 123 of them!!",
    "<|endoftext|> is ordinary here",
    "naïve façade — “quoted” 漢字 😀 ΣΑΣ İstanbul",
    "x" * 5000 + " " + "ab" * 3000,
    "word " * 12000,
    "é" * 300,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "other", 7) for i, t in enumerate(TEXTS)], DOCS).repartition(3)


def expected(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_library_on_random_text(library):
    random.seed(5)
    letters = [chr(c) for c in range(0x250)] + list("'''strevlmd  \n\n<|>’—") * 12 + ["é", "漢", "😀", "İ", "ς", "́"]
    texts = ["".join(random.choices(letters, k=random.randint(0, 70))) for _ in range(3000)]
    texts += ["".join(random.choices("abcdefgh"[:k], k=random.randint(0, 4000))) for k in (1, 2, 3, 5, 8) for _ in range(12)]
    ids, starts = encoder(tokenizer_file()).encode(texts)
    for i, text in enumerate(texts):
        assert ids[starts[i] : starts[i + 1]].tolist() == expected(library, text), text


def test_long_words_of_any_script_are_merged_by_halves(library, monkeypatch):
    random.seed(8)
    scripts = ["漢字仮名交文", "абвгдежз", "αβγδσς", "😀😃🎉", "กขคงจ", "é́ñЙ"]
    texts = ["".join(random.choices(letters, k=n)) for letters in scripts for n in (15, 30, 70, 900, 5000)]
    texts += [f"Ein Wort, {t} it's 12 {t}'s — end" for t in texts] + ["漢" * 400 + " <|endoftext|> " + "字" * 400, "<|ENDOFTEXT|>" + "漢" * 400]
    tokens, merged = encoder(tokenizer_file()), []
    merge = tokens.runs.merge
    monkeypatch.setattr(tokens.runs, "merge", lambda word: merged.append(word) or merge(word))
    ids, starts = tokens.encode(texts)
    for i, text in enumerate(texts):
        assert ids[starts[i] : starts[i + 1]].tolist() == expected(library, text), text[:50]
    assert len(merged) > 50


def test_round_trip_digests(docs, library):
    got = {r.doc_id: r for r in codec.round_trip_digests(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = expected(library, text)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_encode_documents_returns_ids(docs, library):
    for row in codec.encode_documents(docs).collect():
        assert row.ids == expected(library, row.text)


def test_length_histogram(spark):
    rows = {r.length: r for r in lengths.length_histogram(spark.createDataFrame([(n,) for n in (0, 3, 3, 5, 2000)], "length long")).collect()}
    assert {n: r.documents for n, r in rows.items()} == {0: 1, 3: 2, 5: 1, 2000: 1}
    assert (rows[3].documents_longer, rows[3].tokens_longer, rows[3].tokens, rows[3].tokens_kept) == (2, 2005, 2011, 12)
    assert rows[3].share_within == 0.6 and rows[2000].tokens_kept == 2011
    assert lengths.length_histogram(spark.createDataFrame([], "length long")).collect() == []


def test_encoded_lengths(docs, library):
    assert Counter(r.length for r in lengths.encoded_lengths(docs).collect()) == Counter(len(expected(library, t)) for t in TEXTS)


@pytest.mark.parametrize("kinds", [1, 60, 49000])
def test_range_coder_round_trip(kinds):
    rng = np.random.default_rng(kinds)
    for n in (0, 1, 2, 1023, 1024, 1025, 7000):
        ids = rng.integers(0, kinds, n).astype(np.uint32)
        assert (range_coder.decode(range_coder.encode(ids)) == ids).all()


def test_range_coder_notices_damage_and_compresses():
    ids = np.tile(np.arange(50, dtype=np.uint32), 400)
    data = range_coder.encode(ids)
    assert len(data) < len(ids) / 2
    damaged = bytearray(data)
    damaged[-40] ^= 255
    with pytest.raises(ValueError):
        range_coder.decode(bytes(damaged))


def test_archive(spark, docs, library):
    folder = new_folder(spark, "archive-test")
    archive.write_archive(docs, folder)
    got, start = {r.doc_id: r for r in archive.read_archive(spark, folder).collect()}, 0
    for i, text in enumerate(TEXTS):
        ids = np.frombuffer(got[i].ids, "<u4").tolist()
        assert (got[i].start, ids) == (start, [*expected(library, text), archive.END_ID])
        start += len(ids)


def test_archive_of_nothing(spark):
    folder = new_folder(spark, "archive-test")
    archive.write_archive(spark.createDataFrame([], DOCS), folder)
    assert archive.read_archive(spark, folder).collect() == []


def test_packing_places_every_id_once(docs, library):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(TEXTS):
        ids, at = np.array([*expected(library, text), packing.END_ID], "<u4"), 0
        for row in sorted(pieces[i], key=lambda r: r.start):
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + row.length].tobytes()))
            at += row.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY


def test_plan_is_close_to_the_least_possible():
    rng = np.random.default_rng(1)
    demand = np.bincount(np.minimum(rng.geometric(0.02, 3000), 256) - 1, minlength=256)
    patterns, uses = packing.whole_plan(demand)
    assert (uses @ patterns == demand).all()
    assert (patterns @ np.arange(1, 257) <= 256).all()
    assert uses.sum() <= np.ceil(demand @ np.arange(1, 257) / 256) * 1.02 + 1


def test_long_planning_ends_after_spark_work(spark, monkeypatch):
    assert spark.range(1000).selectExpr("sum(id)").first()[0] == 499500
    inverted = []
    monkeypatch.setattr(packing, "_inverse", lambda m, f=packing._inverse: inverted.append(len(m)) or f(m))
    rng = np.random.default_rng(3)
    demand = np.bincount(np.minimum(rng.lognormal(4, 1, 200_000).astype(int), 256 - 1), minlength=256)
    patterns, uses = packing.whole_plan(demand)
    assert inverted  # over 256 steps
    assert (uses @ patterns == demand).all()


def test_inverse():
    matrix = np.random.default_rng(2).integers(0, 5, (40, 40)).astype(float)
    assert np.allclose(packing._inverse(matrix) @ matrix, np.eye(40))


def test_packing_nothing(spark):
    assert packing.pack_documents(spark.createDataFrame([], DOCS)).collect() == []
