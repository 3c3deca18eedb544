"""Packing plans against an exhaustive search, and packed tokens against the tokenizer library."""

import os
import random
from collections import Counter
from functools import lru_cache
from itertools import combinations

import numpy as np
import pytest

from botsieve.llm.packing import Stock, cut_documents, dominant, pack_pieces, plan
from botsieve.llm.queries import packed_documents
from botsieve.llm.token_caches import packed, tokenizer, word_ids

rng = random.Random(3)


@lru_cache(None)
def fewest(pieces, capacity):
    """The least number of sequences for ``pieces``, longest first, by trying every set with the longest one."""
    if not pieces:
        return 0
    first, rest = pieces[0], pieces[1:]
    left = {tuple(x for i, x in enumerate(rest) if i not in chosen)
            for k in range(len(rest) + 1) for chosen in combinations(range(len(rest)), k) if first + sum(rest[i] for i in chosen) <= capacity}
    return 1 + min(fewest(pieces, capacity) for pieces in left)


def test_fixed_sets_are_part_of_a_best_packing():
    for _ in range(400):
        capacity = rng.choice([10, 20, 37])
        least = rng.choice([1, 2, 3, capacity // 4])
        pieces = sorted((rng.randint(least, capacity) for _ in range(rng.randint(0, 8))), reverse=True)
        stock, fixed = Stock(Counter(pieces)), 0
        for piece in reversed(list(stock.lengths)):
            while piece in stock.counts and (chosen := dominant(stock, piece, capacity)):
                fixed += stock.take(chosen)[0]
        left = sorted((x for x, n in stock.counts.items() for _ in range(n)), reverse=True)
        assert fixed + fewest(tuple(left), capacity) == fewest(tuple(pieces), capacity)


def test_plans_hold_every_piece_and_are_tight():
    counts = Counter(min(4096, 1 + int(rng.lognormvariate(6, 1.2))) for _ in range(50_000))
    layouts = plan({length: 1000 * n for length, n in counts.items()}, 4096)
    held = Counter()
    for n, kinds in layouts:
        assert sum(length * times for length, times in kinds) <= 4096
        held.update({length: n * times for length, times in kinds})
    assert held == {length: 1000 * n for length, n in counts.items()}
    assert sum(n for n, _ in layouts) <= 1.001 * sum(length * n for length, n in held.items()) / 4096


def check_sequences(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sorted(sequences) == list(range(len(sequences)))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity


def test_documents_are_cut_and_packed(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["a", "Σ", " ", "\n", "\x0b", "\x1c", "\x85", "\xa0", "́", "é", "'s", "<|endoftext|>", "!", "12", "日本", "\x00", "İ"]
    texts = [None, "", " \n", "word " * 500, *("".join(rng.choices(odd, k=40)) for _ in range(200))]
    docs = spark.createDataFrame([*enumerate(texts), (None, "a"), (3, texts[3])], "doc_id long, text string").repartition(3)
    pieces = cut_documents(docs, path, capacity=64)
    rows = pack_pieces(pieces.selectExpr("*", "1 as part", "2 as number", "3 as offset"), 64).collect()
    wanted = Counter()
    for i, text in [*enumerate(texts), (None, "a"), (3, texts[3])]:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        wanted.update((i, n, start, tuple(ids[start:start + 64])) for n, start in enumerate(range(0, len(ids), 64)))
    assert Counter((r["doc_id"], r["piece"], r["start"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows) == wanted
    assert {(r["part"], r["number"]) for r in rows} == {(1, 2)}
    check_sequences(rows, 64)
    assert pack_pieces(pieces.where("false"), 64).count() == 0


def test_latin_words_get_the_ids_of_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    words, library = word_ids(definition), tokenizer(definition)
    texts = [*words.latin.CHARACTERS, *("".join(rng.choices("'sStTrReEvVmMlLdD12²¼ªéÉß_-#", k=rng.randint(1, 12))) for _ in range(5000))]
    assert sum(map(bool, map(words.latin.known, texts))) == len(texts) - 1  # a special token may begin with "<"
    words.learn({t.encode() for t in texts})
    assert [words[t.encode()] for t in texts] == [packed(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert not words.latin.known("a<|endoftext|>") and not words.latin.known("e\u0301")


def test_packing_runs_apart_from_the_tokenizer(spark, tmp_path):
    spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    packing = packed_documents(spark, str(tmp_path))
    assert packing.count() == 2
    folder = spark.conf.get("spark.checkpoint.dir") + "/botsieve/cut_documents"
    assert any(spark.read.parquet(f"{folder}/{run}").count() == 2 for run in os.listdir(folder))


def test_wrong_input_is_refused(spark):
    with pytest.raises(ValueError):
        cut_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with pytest.raises(ValueError):
        pack_pieces(spark.range(1), 1 << 20, "id")
