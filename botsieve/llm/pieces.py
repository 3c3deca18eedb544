"""SentencePiece encoding and decoding with a table of each prefix's last piece.

For byte-pair models every prefix of a text has exactly one last piece: the piece that ends
there, and that stands unmerged beside the last piece of the prefix before it.  An automaton
over the vocabulary proposes the pieces that end at a position, a pair test keeps the right
one, and the ids are read off backwards.  Texts are cut where no piece of the vocabulary
reaches across, and each distinct cut is encoded once per worker.
"""

from __future__ import annotations

import hashlib
import re
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from botsieve.llm.texts import by_id, map_texts

SPACE = "▁"
NEVER = float("-inf")
CACHED_CUTS = 400_000
CACHED_PAIRS = 400_000
ENCODED = "doc_id long, n_tokens long, ids binary, decoded string"


class Vocabulary:
    """Pieces, scores and kinds of a model, in a form that travels to the workers."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.scores = [model.get_score(i) for i in ids]
        self.control = {i for i in ids if model.is_control(i)}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.unknown, self.begin, self.end = model.unk_id(), model.bos_id(), model.eos_id()
        if len(self.bytes) != 256:
            raise ValueError("the model must spell unknown characters as bytes")
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("the model has pieces that reach across spaces")


class Pairs(dict):
    """Whether piece ``right`` stays unmerged after piece ``left``, under ``left * count + right``.

    ``left`` is -1 at the start of a text and after a character outside the vocabulary.
    """

    def __init__(self, vocab: Vocabulary, ids: dict[str, int]):
        super().__init__()
        self.pieces, self.scores, self.ids = vocab.pieces, vocab.scores, ids

    def _score(self, text: str) -> float:
        piece = self.ids.get(text)
        return NEVER if piece is None else self.scores[piece]

    def _merged(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, leftmost first, until none are left."""
        parts = list(text)
        scores = [self._score(a + b) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > NEVER:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = self._score(parts[i - 1] + parts[i])
            if i < len(scores):
                scores[i] = self._score(parts[i] + parts[i + 1])
        return parts

    def __missing__(self, key: int) -> bool:
        left, right = divmod(key, len(self.pieces))
        pair = [self.pieces[i] for i in (left, right) if i >= 0]
        if len(self) >= CACHED_PAIRS:
            self.clear()
        found = self[key] = self._merged("".join(pair)) == pair
        return found


class Codec(dict):
    """Encoder and decoder; as a mapping it holds the ids of text cuts seen lately."""

    def __init__(self, vocab: Vocabulary):
        super().__init__()
        self.vocab = vocab
        special = {*vocab.control, *vocab.bytes.values(), vocab.unknown}
        self.ids = {p: i for i, p in enumerate(vocab.pieces) if i not in special}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.sizes = [len(p) for p in vocab.pieces]
        self.pairs = Pairs(vocab, self.ids)
        known = {c for p in self.ids for c in p}
        # a character outside the vocabulary never merges, so a line break can end a cut
        self.cuts = re.compile(" +[^ ]*" if "\n" in known else "\n| +[^ \n]*|[^ \n]+").findall
        self.surface = [p.replace(SPACE, " ").encode() for p in vocab.pieces]
        self.surface[vocab.unknown] = " ⁇ ".encode()
        for byte, i in vocab.bytes.items():
            self.surface[i] = bytes([byte])

    def __missing__(self, cut: str) -> bytes:
        text = cut.replace(" ", SPACE)
        last = [-1] * (len(text) + 1)
        pairs, sizes, count = self.pairs, self.sizes, len(self.sizes)
        for end, piece in self.automaton.iter(text):
            end += 1
            if last[end] < 0 and pairs[last[end - sizes[piece]] * count + piece]:
                last[end] = piece
        ids = []
        at = len(text)
        while at:
            piece = last[at]
            if piece >= 0:
                ids.append(piece)
                at -= sizes[piece]
            else:
                at -= 1
                ids.extend(self.vocab.bytes[b] for b in reversed(text[at].encode()))
        if len(self) >= CACHED_CUTS:
            self.clear()
        out = self[cut] = struct.pack("<%dI" % len(ids), *ids[::-1])
        return out

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` with begin and end ids, as little-endian 32-bit integers."""
        ends = np.array([self.vocab.begin, self.vocab.end], dtype="<u4").tobytes()
        if not text:
            return ends
        cuts = self.cuts(" " + text.replace(SPACE, " "))
        return b"".join((ends[:4], *map(self.__getitem__, cuts), ends[4:]))

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``: pieces joined, the leading space that encoding adds taken off."""
        runs: list[list[int]] = [[]]
        for i in np.frombuffer(ids, dtype="<u4").tolist():
            if i not in self.vocab.control:
                runs[-1].append(i)
            elif runs[-1]:
                runs.append([])  # a control id ends a run of byte pieces
        data = [b"".join(map(self.surface.__getitem__, run)) for run in runs]
        if runs[0] and self.vocab.pieces[runs[0][0]].startswith(SPACE):
            data[0] = data[0][1:]
        return "".join(map(_decoded, data))


def _decoded(data: bytes) -> str:
    """Decode UTF-8, with one replacement character for every byte that belongs to no character."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        out = []
    while data:
        n = next((n for n in (1, 2, 3, 4) if _is_character(data[:n])), 0)
        out.append(data[:n].decode() if n else "�")
        data = data[max(n, 1):]
    return "".join(out)


def _is_character(data: bytes) -> bool:
    try:
        return len(data.decode()) == 1
    except UnicodeDecodeError:
        return False


_codecs: dict[str, Codec] = {}


def _codec(key: str, vocab: Vocabulary) -> Codec:
    """One codec per worker process and model, kept between tasks."""
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(vocab)
    return _codecs[key]


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every whole text, and the text decoded from them.

    Returns ``doc_id, n_tokens, ids, decoded``: ids are little-endian 32-bit integers with the
    begin and end ids.  A null text counts as empty; every input row gives one row, repeated
    ids and null ids included.  ``model_file`` is read on the driver only.
    """
    vocab = Vocabulary(model_file)
    key = hashlib.sha256(repr((vocab.pieces, vocab.scores)).encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(vocab)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = _codec(key, shared.value)
        ids = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
             pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())],
            names=["doc_id", "n_tokens", "ids", "decoded"])

    return map_texts(by_id(docs, id_col, text_col), encode, ENCODED)
