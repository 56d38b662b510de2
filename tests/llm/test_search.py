"""Top-k search, fingerprints and near-duplicate classes against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starling.llm import fingerprint, neardup, topk

DOCS = "doc_id long, text string, copy string, component long"


def test_top_k_with_ties_copies_and_unsound_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 6)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 420)]  # a vector with many copies
    rows += [(500, None), (501, [1.0, None]), (502, [float("nan")] * 6), (503, [float("inf")] * 6), (504, [0.5]), (None, [1.0] * 6)]
    vectors = topk.whole_number_vectors(spark.createDataFrame(rows, "id long, vector array<double>").repartition(5))
    got = sorted(tuple(r) for r in topk.top_k(vectors, vectors.filter("id % 50 = 0 or id = 7")).collect())
    sound = {i: np.floor(256 * np.array(v + [0.0] * (6 - len(v)))) for i, v in rows[:420] + [(504, [0.5])]}
    want = []
    for q in [i for i in sound if i % 50 == 0 or i == 7]:
        best = sorted((-int(sound[q] @ v), i) for i, v in sound.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == sorted(want)


def test_top_k_with_few_or_no_others(spark):
    def search(rows):
        vectors = spark.createDataFrame(rows, "id long, vector array<double>")
        return sorted(tuple(r) for r in topk.top_k(vectors, vectors).collect())

    assert search([(1, [2.0]), (2, [3.0])]) == [(1, 1, 2, 6), (2, 1, 1, 6)]
    assert search([]) == []


def test_fingerprints_add_up_and_ignore_paragraph_order(spark):
    rows = [("ab", "one two three\nfour five"), ("ba", "four five\none two three"), ("a", "one two three"), ("b", "four five"), ("c", "one three two\nfour five")]
    table = fingerprint.fingerprints(spark.createDataFrame(rows, "name string, text string"), "name")
    found = {r.name: r.fingerprint for r in table.collect()}
    assert found["ab"] == found["ba"] != found["c"]
    pair = spark.createDataFrame([(found["ab"], found["a"], found["b"])], "ab array<long>, a array<long>, b array<long>")
    sums = pair.select(fingerprint.combined(F.col("a"), F.col("b")), fingerprint.combined(F.col("ab"), F.col("b"), -1)).first()
    assert list(sums) == [found["ab"], found["a"]]


def test_edited_fingerprints(spark):
    random.seed(1)
    texts = [" ".join("".join(random.choices("abcdefg", k=4)) for _ in range(n)) for n in (300, 250, 400)] + [None, "", "é😀x"]
    texts.append(texts[0])
    docs = spark.createDataFrame([(i * 10, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(4)
    got = {r.doc_id: r for r in fingerprint.edited_fingerprints(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, following, row = text or "", texts[(i + 1) % len(texts)] or "", got[i * 10]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert got[0].fingerprint == got[60].fingerprint and got[60].near_next == 1
    assert all(got[i].near_edited > 0.3 > got[i].near_next for i in (0, 10))
    assert fingerprint.edited_fingerprints(spark.createDataFrame([], DOCS)).collect() == []


def test_repeated_documents_keep_all_their_fingerprints(spark):
    rows = [(1, "one two three", "x", 1)] * 4 + [(2, "four five", "x", 1)]
    got = Counter((r.doc_id, r.fingerprint) for r in fingerprint.edited_fingerprints(spark.createDataFrame(rows, DOCS)).collect())
    assert sorted(n for _, n in got.items()) == [1, 4]


def test_signatures_estimate_similarity():
    random.seed(3)
    base = [f"w{random.randrange(5000)}" for _ in range(600)]
    changed = [w if i % 60 else "new" for i, w in enumerate(base)]
    runs = [{tuple(words[i : i + 5]) for i in range(596)} for words in (base, changed)]
    signed, _ = neardup.signatures([" ".join(base), " ".join(changed)])
    assert abs((signed[0] == signed[1]).mean() - len(runs[0] & runs[1]) / len(runs[0] | runs[1])) < 0.12


def test_near_duplicate_classes(spark):
    random.seed(4)
    base = [[f"w{random.randrange(9000)}" for _ in range(500)] for _ in range(4)]
    texts = [" ".join(b) for b in base]
    near = [" ".join(base[0][:k] + ["changed"] + base[0][k + 1 :]) for k in range(3, 480, 8)]  # a large group
    rows = texts + near + [texts[1], texts[1] + " end", None, "", "...", "short text", "Short text!", "another text"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)], DOCS).repartition(4)
    got = {r.doc_id: r.class_id for r in neardup.near_duplicate_classes(docs).collect()}
    n = 4 + len(near)
    want = {i: i for i in range(len(rows))} | {i: 0 for i in range(4, n)} | {n: 1, n + 1: 1, n + 3: n + 2, n + 6: n + 5}
    assert got == want
    assert neardup.near_duplicate_classes(spark.createDataFrame([], DOCS)).collect() == []


def test_links_join_all_similar_texts_that_share_a_bucket(spark):
    # Made-up signatures: edits of one text, so that most pairs share buckets and few are similar.
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 16, neardup.SIZE)
    signed = np.where(rng.random((900, neardup.SIZE)) < rng.uniform(0.1, 0.25, (900, 1)), rng.integers(0, 1 << 16, (900, neardup.SIZE)), base).astype(np.uint16)
    bands = [[hash((k, *row[k * neardup.ROWS : (k + 1) * neardup.ROWS].tolist())) for k in range(neardup.BANDS)] for row in signed]
    rows = [(i, bytearray(row.tobytes()), bands[i]) for i, row in enumerate(signed)]
    found = neardup.components(neardup.links(spark.createDataFrame(rows, "id long, signature binary, bands array<long>")))
    got = {i: i for i in range(900)} | {r.id: r.component for r in found.collect()}
    want, keys = list(range(900)), np.array(bands)
    for i in range(900):
        for j in np.flatnonzero(((signed == signed[i]).mean(axis=1) >= neardup.SIMILAR) & (keys == keys[i]).any(axis=1)):
            low, high = sorted((want[i], want[j]))
            want = [low if w == high else w for w in want] if low < high else want
    assert 50 < len(set(want)) < 850 and got == dict(enumerate(want))


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in neardup.components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}
