"""Runs of repeated phrases against a plain search, on made-up words and odd rows."""

import random

from botsieve.llm.periodic_runs import find_periodic_runs, find_runs

rng = random.Random(1)


def plain_runs(words, least, times):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i >= p:
                found.setdefault((i, j + p), p)
            i = max(j, i + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items() if e - s >= max(least, times * p))


def made_up_words():
    n = rng.randint(0, 40)
    words = rng.choices([b"a", b"b", b"c"][:rng.choice([1, 2, 3])], k=n)
    if n and rng.random() < 0.6:
        start = rng.randrange(n)
        period = 1 + rng.randrange((n - start) // 3 + 1)
        words = [words[i if i < start else start + (i - start) % period] for i in range(n)]
    return words


def test_runs_equal_a_plain_search():
    for _ in range(600):
        texts = [made_up_words() for _ in range(rng.randint(1, 4))]
        for least, times in ((6, 4), (2, 2)):
            assert [list(map(tuple, found.tolist())) for found in find_runs(texts, least, times)] == [plain_runs(w, least, times) for w in texts]


def test_texts_say_every_phrase_once(spark):
    long = " ".join(f"w{i}" for i in range(150_000))
    texts = [(1, "one  two\nthree " * 4 + "end", 7), (2, None, 7), (3, "", 7), (4, "no no no no no no", 7), (4, "no no no no no no", 7), (None, "a b", None), (6, long, 1), (7, "no " * 120_000, 1)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, runs int")
    found = sorted(((r["doc_id"] or 0, [tuple(x) for x in r["runs"]], r["collapsed"]) for r in find_periodic_runs(docs).collect()))
    once = (4, [(0, 6, 1)], "no")
    assert found == [(0, [], "a b"), (1, [(0, 12, 3)], "one two three end"), (2, [], ""), (3, [], ""), once, once, (6, [], long), (7, [(0, 120_000, 1)], "no")]
    assert find_periodic_runs(docs.where("false")).count() == 0
