"""Token ids of short texts, remembered by each worker within a fixed number of bytes."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from sys import getsizeof
from unicodedata import category

import numpy as np

MOST_BYTES = 160 << 20
AT_ONCE = 500
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as they are, the others from U+0100 on
# The byte that each letter of a byte-level vocabulary stands for.
BYTE_LETTERS = {chr(b): b for b in _PLAIN} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*_PLAIN}))}


class Remembered(dict):
    """What ``fn`` gives for the keys seen lately; long ones are worked out anew each time.

    Once half of the bytes are used up, the keys held so far turn old.  Old ones that come up again are
    kept, the others go when the next half is full, so rare keys don't push out frequent ones.
    """

    def __init__(self, fn: Callable[[bytes], bytes], most_bytes: int = MOST_BYTES):
        super().__init__()
        self.fn, self.half, self.held, self.old = fn, most_bytes // 2, 0, {}

    def __missing__(self, key: bytes) -> bytes:
        value = self.old.get(key)
        if value is None:
            value = self.fn(key)
        self.keep(key, value)
        return value

    def keep(self, key: bytes, value: bytes) -> None:
        size = 100 + getsizeof(key) + getsizeof(value)
        if size <= self.half // 1000:
            if self.held + size > self.half:
                self.old = dict(self)
                self.clear()
                self.held = 0
            self.held += size
            self[key] = value


@lru_cache(maxsize=2)
def tokenizer(definition: str):
    """A tokenizer from the JSON text of its file, built once for each worker process."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, dtype="<u4").tobytes()


class LatinWords:
    """Ids of words in Latin letters, several times as fast as the tokenizer itself gives them.

    For tokenizers that lower the case, part a text into letters, single digits and other signs, and merge
    the bytes of each part up to a last token marked as such.  Here a zero byte after each part is that mark.
    """

    NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
    PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    # no combining signs, white space or control characters, also not in lower case
    CHARACTERS = [c for c in map(chr, [*range(0x21, 0x7F), *range(0xA1, 0x300)]) if c.lower() < "\u0300" and len(c.lower()) == 1]

    def __init__(self, parts: dict):
        import tiktoken

        end, special = parts["model"]["end_of_word_suffix"], {t["id"]: t["content"] for t in parts["added_tokens"]}
        ranks = {}
        for token, i in parts["model"]["vocab"].items():
            if i not in special:
                last = token.endswith(end)
                ranks[bytes(map(BYTE_LETTERS.__getitem__, token.removesuffix(end) if last else token)) + b"\0" * last] = i
        self.line = ranks[b"\n"]
        self.model = tiktoken.Encoding("latin words", pat_str=r"[^\n\x00]+\x00|\n", mergeable_ranks=ranks, special_tokens={})
        letters, digits = (re.escape("".join(c for c in self.CHARACTERS if category(c)[0] == kind)) for kind in "LN")
        self.part = re.compile(self.PARTS.replace(r"\p{L}", letters).replace(r"\p{N}", digits))
        begun = {content[0] for content in special.values()}  # these words may hold a special token
        self.known = re.compile(f"[{re.escape(''.join(c for c in self.CHARACTERS if c not in begun))}]+").fullmatch

    @classmethod
    def of(cls, definition: str) -> LatinWords | None:
        """None if the tokenizer with this JSON text works in another way."""
        parts = json.loads(definition)
        model, splits = parts["model"], (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        usual = (model["type"] == "BPE" and model.get("end_of_word_suffix") and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges"))
                 and (parts["normalizer"] or {}).get("normalizers") == cls.NORMALIZERS and [s["type"] for s in splits] == ["Split", "ByteLevel"]
                 and splits[0]["pattern"] == {"Regex": cls.PARTS} and splits[0]["behavior"] == "Removed" and splits[0]["invert"]
                 and not splits[1]["add_prefix_space"] and not splits[1]["use_regex"])
        if not usual:
            return None
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        single = [i for token, i in model["vocab"].items() if len(token.removesuffix(model["end_of_word_suffix"])) == 1]
        return cls(parts) if len(single) == 512 and merged == sorted(merged) and max(single) < merged[0] else None

    def encode(self, words: list[str]) -> list[bytes]:
        """Packed ids of each of ``words``, all of them ``known``."""
        ids = np.array(self.model.encode_ordinary(self.part.sub("\\g<0>\0", "\n".join(words).lower())), dtype="<u4")
        lines, data = (4 * np.flatnonzero(ids == self.line)).tolist(), ids.tobytes()
        return [data[a:b] for a, b in zip([0, *(n + 4 for n in lines)], [*lines, len(data)])]


class WordIds(Remembered):
    """Packed ids of single words, for tokenizers that drop the white space between them."""

    def __init__(self, definition: str):
        self.model, self.latin = tokenizer(definition), LatinWords.of(definition)
        super().__init__(lambda word: packed(self.model.encode(word.decode(), add_special_tokens=False).ids))

    def learn(self, words: set[bytes]) -> None:
        """Look up the unknown ones of ``words`` many at a time, which is faster than one by one."""
        new = [w for w in words if w not in self and w not in self.old]
        if self.latin:
            plain, other = [], []
            for word in new:
                (plain if self.latin.known(word.decode()) else other).append(word)
            for start in range(0, len(plain), AT_ONCE):
                some = plain[start:start + AT_ONCE]
                for word, ids in zip(some, self.latin.encode([w.decode() for w in some])):
                    self.keep(word, ids)
            new = other
        for start in range(0, len(new), AT_ONCE):
            some = new[start:start + AT_ONCE]
            texts = [w.decode() for w in some]
            found = self.model.encode("\n".join(texts), add_special_tokens=False)
            first, ends = [a for a, _ in found.offsets], np.cumsum([len(t) + 1 for t in texts])
            ids, cuts = packed(found.ids), [0, *(4 * np.searchsorted(first, ends)).tolist()]
            for word, a, b in zip(some, cuts, cuts[1:]):
                self.keep(word, ids[a:b])


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    return WordIds(definition)
