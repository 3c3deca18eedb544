"""Secret scans: fixed patterns, and formats learned from labelled credentials.

For every credential format a prefix tree of labelled examples is merged, state by state, into
a probabilistic automaton: two states merge when the shares of what follows them differ no more
than chance allows.  Every string that starts and ends at a boundary, such as an equals sign, a
slash or a full stop, is then scored by its likelihood under each format.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from botsieve.llm.texts import by_id, map_texts

BASE = {
    "assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
LEARNED = "format"
KINDS = [*BASE, LEARNED]
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
BOUNDARY = re.compile(r"^|(?<=[+/_.=-])")
_WORD = string.ascii_letters + string.digits
_URL = _WORD + "-_"
# Public credential formats: fixed strings, and stretches of characters with their least and greatest length.
FORMATS = {
    "code host token": ["ghp_", (_WORD, 36, 36)],
    "code host app token": ["ghs_", (_WORD, 36, 36)],
    "repository token": ["glpat-", (_URL, 20, 20)],
    "package token": ["npm_", (_WORD, 36, 36)],
    "payment key": ["sk_live_", (_WORD, 24, 24)],
    "maps key": ["AIza", (_URL, 35, 35)],
    "chat token": ["xoxb-", (string.digits, 10, 13), "-", (string.digits, 10, 13), "-", (_WORD, 24, 24)],
    "mail key": ["SG.", (_URL, 22, 22), ".", (_URL, 43, 43)],
    "signed token": ["eyJhbGciOi", (_WORD, 10, 50), ".", (_URL, 15, 200), ".", (_URL, 43, 86)],
}
# A state followed by so many different characters takes any letter or digit of the kinds among them.
FREE = 8
SPANS = "doc_id long, n_assign long, n_access long, n_hex long, base string, spans string"


def made_up_credentials(each: int = 150, seed: int = 7) -> dict[str, list[str]]:
    """Labelled training strings: random ones that follow the public formats, the first of each as short as it may be; none is real."""
    rng = random.Random(seed)
    return {name: ["".join(p if isinstance(p, str) else "".join(rng.choices(p[0], k=rng.randint(p[1], p[2] if i else p[1]))) for p in parts) for i in range(each)]
            for name, parts in FORMATS.items()}


class Automaton:
    """A probabilistic automaton merged from the prefix tree of one format's examples."""

    def __init__(self, examples: list[str], alpha: float = 1e-6):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [defaultdict(int)]
        self.total = [0]
        for example in examples:
            state = 0
            for c in example:
                self.count[state][c] += 1
                self.total[state] += 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({}), self.count.append(defaultdict(int)), self.total.append(0)
                state = self.next[state][c]
            self.total[state] += 1
        self.slack = math.sqrt(0.5 * math.log(2 / alpha))
        self.steps = {state: self._steps(state) for state in self._merge()}
        self.shortest, self.least = min(map(len, examples), default=0), -math.inf
        self.least = min((self._scores(e, 0, len(e))[-1] / len(e) for e in examples if e), default=0.0) - 0.5

    def _alike(self, a: int, b: int) -> bool:
        """Whether the shares of each next character, here and after it, differ by no more than chance."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.total[a], self.total[b]
            if n and m:
                limit = self.slack * (1 / math.sqrt(n) + 1 / math.sqrt(m))
                if any(abs(self.count[a].get(c, 0) / n - self.count[b].get(c, 0) / m) > limit for c in {*self.count[a], *self.count[b]}):
                    return False
            pairs.extend((self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys() if self.next[a][c] != self.next[b][c])
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.total[a] += self.total[b]
            for c, n in self.count[b].items():
                self.count[a][c] += n
                if c in self.next[a]:
                    pairs.append((self.next[a][c], self.next[b][c]))
                else:
                    self.next[a][c] = self.next[b][c]

    def _merge(self) -> list[int]:
        """Settle states from the start outwards: each joins the last settled state it is like, or is settled itself.

        States seen a few times are like any; joined to the start, they would let a format begin with anything.
        """
        settled = [0]
        while True:
            found = next(((s, c, t) for s in settled for c, t in self.next[s].items() if t not in settled), None)
            if not found:
                return settled
            state, c, other = found
            match = next((s for s in reversed(settled) if self._alike(s, other)), None)
            if match is None:
                settled.append(other)
            else:
                self.next[state][c] = match
                self._fold(match, other)

    def _steps(self, state: int) -> dict[str, tuple[float, int]]:
        """Log-likelihood and next state of each character that may follow."""
        counts, total = self.count[state], self.total[state]
        steps = {c: (math.log(n / total), self.next[state][c]) for c, n in counts.items()}
        if len(counts) >= FREE:
            usual = Counter(self.next[state][c] for c in counts).most_common(1)[0][0]
            for kind in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
                if any(c in counts for c in kind):
                    steps = {c: (-math.log(total + 1), usual) for c in kind} | steps
        return steps

    def _scores(self, text: str, start: int, end: int) -> list[float]:
        """Log-likelihoods of the stretches from ``start``, by length, as far as the automaton has a way on."""
        state, total, scores = 0, 0.0, []
        for i in range(start, end):
            step = self.steps[state].get(text[i])
            if step is None:
                break
            total += step[0]
            scores.append(total)
            state = step[1]
        return scores

    def longest(self, text: str, start: int, end: int) -> int:
        """Where the longest accepted stretch from ``start`` ends: at a boundary, not after a full stop; ``start`` if there is none."""
        scores = self._scores(text, start, end)
        for size in range(len(scores), max(self.shortest, 1) - 1, -1):
            at = start + size
            if scores[size - 1] >= self.least * size and text[at - 1] != "." and (at == end or not text[at].isalnum()):
                return at
        return start


def find_spans(text: str, formats: list[Automaton]) -> list[tuple[int, int, str]]:
    """Base spans, then candidates outside them that look like a learned format; by start, then kind."""
    found = [(m.start(), KINDS.index(kind), m.end()) for kind, (pattern, group, size) in BASE.items()
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= size]
    base = sorted(found)
    for m in CANDIDATE.finditer(text):
        upto = m.start()
        for start in (m.start() + b.start() for b in BOUNDARY.finditer(m[0])):
            end = max((f.longest(text, start, m.end()) for f in formats), default=start) if start >= upto else start
            if end > start and not any(a < end and start < b for a, _, b in base):
                found.append((start, KINDS.index(LEARNED), end))
                upto = end
    return [(a, b, KINDS[k]) for a, k, b in sorted(found)]


def scan_secrets(docs: DataFrame, credentials: dict[str, list[str]] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every whole text, as places in code points, ends exclusive.

    Returns ``doc_id, n_assign, n_access, n_hex, base, spans``: ``base`` lists the spans of the
    fixed patterns as ``kind:start:end``, comma-joined, and ``spans`` those and the learned ones.
    ``credentials`` maps a format's name to labelled examples.  Null texts have none.
    """
    formats = [Automaton(examples) for examples in (credentials or made_up_credentials()).values()]
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch.column("text").to_pylist():
            spans = find_spans(text or "", shared.value)
            named = [f"{kind}:{a}:{b}" for a, b, kind in spans]
            kinds = [kind for _, _, kind in spans]
            rows.append((*(kinds.count(k) for k in BASE), ",".join(n for n, k in zip(named, kinds) if k != LEARNED), ",".join(named)))
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns[:3]), *(pa.array(c, pa.string()) for c in columns[3:])],
            names=[c.split()[0] for c in SPANS.split(", ")])
    return map_texts(by_id(docs, id_col, text_col), scan, SPANS)
