"""Repeated runs of words and misspelled terms, compared with trying every substring and every edit."""

import random
from itertools import count

from starling.llm import html_text, toxicity


def test_repeated_runs_equal_all_shared_substrings(spark):
    # Made-up pages of few words, so that runs of all lengths repeat; the last is a copy of the first.
    random.seed(9)
    phrases = [" ".join(random.choices("abcd", k=random.randint(3, 14))) for _ in range(6)]
    rows = []
    for i in range(24):
        lines = [random.choice(phrases) if random.random() < 0.6 else " ".join(random.choices("abcdefgh", k=random.randint(1, 9))) for _ in range(random.randint(1, 5))]
        rows.append((i, f"http://{'xy'[i % 2]}.test/{i}", "\n".join(lines)))
    rows += [(24, "http://x.test/24", rows[0][2]), (25, "http://x.test/25", ""), (26, None, "a b")]
    hosts = {h: {text for _, url, text in rows if url and h in url} for h in ("x.test", "y.test")}

    def kept(url, text):
        texts = [f" {' '.join(t.split())} " for t in hosts.get((url or "")[7:13], ())]
        words, covered = text.split(), set()
        for a in range(len(words)):
            for b in range(a + html_text.RUN, len(words) + 1):
                if sum(f" {' '.join(words[a:b])} " in t for t in texts) >= html_text.LEAST_PAGES:
                    covered.update(range(a, b))
        at = count()
        lines = (" ".join([w for w in line.split() if next(at) not in covered]) for line in text.split("\n"))
        return "\n".join(line for line in lines if line)

    want = {i: kept(url, text) for i, url, text in rows}
    assert sum(want[i] != text for i, _, text in rows) > 5
    pages = spark.createDataFrame(rows, "page_id long, url string, text string").repartition(3)
    assert {r.page_id: r.text for r in html_text.without_host_boilerplate(pages).collect()} == want


def test_misspelled_terms_equal_all_edits():
    random.seed(10)
    terms = {"".join(random.choices("abc", k=random.randint(4, 7))) for _ in range(25)}
    stems = {"ccab", "bbbca"}
    lexicon = toxicity.Lexicon([*terms, *(f"{s}*" for s in stems)])

    def edits(word):
        for i in range(len(word) + 1):
            yield from (word[:i] + c + word[i:] for c in "abc")
            yield from (word[:i] + c + word[i + 1 :] for c in "abc" if i < len(word))
            yield word[:i] + word[i + 1 :]
            yield word[:i] + word[i + 1 : i + 2] + word[i : i + 1] + word[i + 2 :]

    long_terms = {t for t in terms if len(t) >= toxicity.FUZZY_FROM}
    found = set()
    for _ in range(4000):
        word = "".join(random.choices("abc", k=random.randint(0, 9)))
        near = len(word) >= toxicity.FUZZY_FROM and not long_terms.isdisjoint(edits(word))
        want = 0 if word in terms or word.startswith(tuple(stems)) else 1 if near else None
        assert lexicon.distance(word) == want, word
        found.add(want)
    assert found == {0, 1, None}
