"""Aligned tokens against both tokenizer libraries and a plain alignment, on made-up texts and odd rows."""

import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from botsieve.llm.token_alignment import Pair, align_tokens, count_links, shared_ends

rng = random.Random(4)
PARTS = ["a", "Σ", " ", "  ", "\n", "\r", "\t", "\x0b", "\x1c", "\x85", "\xa0", "　", "́", "é", "'s", "<|endoftext|>", "<s>", "<0x0A>", "!", "12", "ing",
         "\x00", "▁", ");", "the", "日本", "\U0001F600", "=" * 40, " " * 30]
FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain():
    """Counts, printed groups and links of a text by the libraries alone, comparing all ends."""
    import sentencepiece
    from tokenizers import Tokenizer

    one, other = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    one.encode_special_tokens = True
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        pair = Pair(a.read(), b.read())

    def align(text):
        a, b = one.encode(f" {text}", add_special_tokens=False).ids if text else [], other.encode(text or "")
        data_a, data_b = [pair.bytes_a[i] for i in a], [pair.bytes_b[i] for i in b]
        if not text or not b"".join(data_a) == b"".join(data_b) == f" {text}".encode():
            return (0, 0, 0, 0, ""), Counter()
        ends_a, ends_b = list(accumulate(map(len, data_a))), list(accumulate(map(len, data_b)))
        groups, i, j = [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        printed = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        return (len(a), len(b), len(groups), links.total(), printed), links

    return align


def test_ends_are_matched_at_any_shift():
    for _ in range(2000):
        size = rng.randint(1, 40)
        a, b = (sorted({size, *rng.sample(range(1, size + 1), rng.randint(0, size))}) for _ in range(2))
        both = sorted({*a} & {*b})
        assert shared_ends(a, b) == ([a.index(e) + 1 for e in both], [b.index(e) + 1 for e in both])


def test_alignment_and_corpus_counts(spark, plain):
    texts = [None, "", " ", "=" * 3000 + " a", *("".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(800))]
    rows = [*enumerate(texts), (None, "the end"), (3, texts[3])]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, id int, row int").repartition(4)
    wanted = [(i, *plain(text)) for i, text in rows]
    counts = Counter(pair for _, _, links in wanted for pair in links)
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    wanted = Counter((i, *shape, sum(n for p, n in links.items() if counts[p] == highest[p[0]]), sum(n * counts[p] for p, n in links.items())) for i, shape, links in wanted)
    aligned = align_tokens(docs, *FILES)
    for most in (100_000, 20):
        assert Counter(map(tuple, count_links(aligned, most).collect())) == wanted
    assert count_links(aligned.where("false")).count() == 0
