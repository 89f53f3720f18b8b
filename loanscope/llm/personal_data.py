"""Finds personal data with patterns and a character-level sequence tagger.

Patterns give the spans that are certain. A bidirectional LSTM with a CRF on top,
written in numpy and trained on labelled spans, adds spans the patterns miss. Every
kind of personal data here holds a digit or an at sign, so the tagger reads the
windows around those characters and no others. Windows overlap; each character's
tag comes from the window that shows most of its surroundings, and the spans of a
text are settled over all its windows at once.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.common import documents

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
WINDOW, STEP = 64, 32
_SIGNAL = re.compile(r"[0-9@]")
_PLACES = "abcdefghijklmnopqrstuvwxyz0123456789@.+-() ,:\n"
_CODES = np.full(128, len(_PLACES) + 1)
_CODES[[ord(c) for c in _PLACES]] = np.arange(len(_PLACES))
_CODES[65:91] = _CODES[97:123]

Span = tuple[int, int, str]


def _valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) of the certain patterns, leftmost first; a match that fails its check is dropped."""
    if not _SIGNAL.search(text):
        return []
    spans = [(m.start(), m.end(), kind) for kind in KINDS if kind != "email" or "@" in text for m in PATTERNS[kind].finditer(text) if _valid(kind, m[0])]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def windows_of(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an at sign, with half a window of surroundings."""
    starts: set[int] = set()
    for m in _SIGNAL.finditer(text):
        at = m.start() // STEP
        starts.update((max(at - 1, 0) * STEP, at * STEP))
    return sorted(starts)


def _encode(texts: list[str]) -> np.ndarray:
    out = np.full((len(texts), WINDOW), len(_PLACES))
    for i, text in enumerate(texts):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        out[i, : len(points)] = np.where(points < 128, _CODES[np.minimum(points, 127)], len(_PLACES) + 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Tagger:
    """BiLSTM-CRF over characters; tags are 0 outside, then one for each kind."""

    def __init__(self, hidden: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.hidden, tags, symbols = hidden, len(KINDS) + 1, len(_PLACES) + 2
        shapes = {"out": (2 * hidden, tags), "bias": (tags,), "moves": (tags, tags)}
        for side in ("f", "b"):
            shapes |= {f"in_{side}": (symbols, 4 * hidden), f"loop_{side}": (hidden, 4 * hidden)}
        self.p = {name: rng.normal(0, 0.2, shape).astype(np.float32) for name, shape in shapes.items()}
        for side in ("f", "b"):
            self.p[f"in_{side}"][:, hidden : 2 * hidden] += 1  # remember by default

    def _run(self, codes: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        h = self.hidden
        state = cell = np.zeros((len(codes), h), np.float32)
        out, trace = np.zeros((*codes.shape, h), np.float32), []
        for t in range(codes.shape[1]) if side == "f" else reversed(range(codes.shape[1])):
            gates = self.p[f"in_{side}"][codes[:, t]] + state @ self.p[f"loop_{side}"]
            i, f, o = np.split(_sigmoid(gates[:, : 3 * h]), 3, axis=1)
            g = np.tanh(gates[:, 3 * h :])
            before, past = cell, state
            cell = f * cell + i * g
            state = o * np.tanh(cell)
            out[:, t] = state
            trace.append((t, i, f, o, g, before, cell, past))
        return out, trace

    def _back(self, codes: np.ndarray, side: str, trace: list, d_out: np.ndarray, grads: dict) -> None:
        d_state = d_cell = np.zeros((len(codes), self.hidden), np.float32)
        for t, i, f, o, g, before, cell, past in reversed(trace):
            d_state = d_state + d_out[:, t]
            squashed = np.tanh(cell)
            d_cell = d_cell + d_state * o * (1 - squashed**2)
            d = np.hstack((d_cell * g * i * (1 - i), d_cell * before * f * (1 - f), d_state * squashed * o * (1 - o), d_cell * i * (1 - g**2)))
            np.add.at(grads[f"in_{side}"], codes[:, t], d)
            grads[f"loop_{side}"] += past.T @ d
            d_state, d_cell = d @ self.p[f"loop_{side}"].T, d_cell * f

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        forward, trace_f = self._run(codes, "f")
        backward, trace_b = self._run(codes, "b")
        both = np.concatenate((forward, backward), axis=2)
        return both @ self.p["out"] + self.p["bias"], both, (trace_f, trace_b)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of ``tags``."""
        emit, both, traces = self._scores(codes)
        moves, (n, length, k) = self.p["moves"], emit.shape
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        total = lambda x, axis: (m := x.max(axis, keepdims=True)).squeeze(axis) + np.log(np.exp(x - m).sum(axis))
        ahead[:, 0] = emit[:, 0]
        for t in range(1, length):
            ahead[:, t] = emit[:, t] + total(ahead[:, t - 1, :, None] + moves, 1)
            behind[:, -t - 1] = total(moves + (emit[:, -t] + behind[:, -t])[:, None, :], 2)
        norm = total(ahead[:, -1], 1)
        d_emit = np.exp(ahead + behind - norm[:, None, None])
        d_emit -= np.eye(k, dtype=np.float32)[tags]
        d_emit /= n
        pair = ahead[:, :-1, :, None] + moves + (emit[:, 1:] + behind[:, 1:])[:, :, None, :] - norm[:, None, None, None]
        d_moves = np.exp(pair).sum((0, 1))
        np.add.at(d_moves, (tags[:, :-1], tags[:, 1:]), -1)
        grads = {name: np.zeros_like(value) for name, value in self.p.items()}
        grads["moves"], grads["bias"] = d_moves / n, d_emit.sum((0, 1))
        grads["out"] = np.tensordot(both, d_emit, ((0, 1), (0, 1)))
        d_both = d_emit @ self.p["out"].T
        self._back(codes, "f", traces[0], d_both[:, :, : self.hidden], grads)
        self._back(codes, "b", traces[1], d_both[:, :, self.hidden :], grads)
        return grads

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 32, rate: float = 0.02, seed: int = 2) -> Tagger:
        """Adam steps over random batches, with a rate that falls to zero."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1 if len(codes) else 1):
            rows = rng.integers(0, len(codes), batch)
            for name, g in self.gradients(codes[rows], tags[rows]).items():
                g = np.clip(g, -1, 1)
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.99 * second[name] + 0.01 * g * g
                self.p[name] -= rate * (1 - step / (steps + 1)) * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)
        return self

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Most likely tag of every character (Viterbi)."""
        emit, _, _ = self._scores(codes)
        best, back = emit[:, 0], np.zeros(emit.shape, np.int8)
        for t in range(1, emit.shape[1]):
            ways = best[:, :, None] + self.p["moves"]
            back[:, t] = ways.argmax(1)
            best = ways.max(1) + emit[:, t]
        tags = np.zeros(codes.shape, np.int8)
        tags[:, -1] = best.argmax(1)
        for t in range(emit.shape[1] - 1, 0, -1):
            tags[:, t - 1] = back[np.arange(len(codes)), t, tags[:, t]]
        return tags


def fit_tagger(examples: list[tuple[str, list[Span]]], windows: int = 3000, steps: int = 250) -> Tagger:
    """Train a tagger on texts with labelled spans, from at most ``windows`` windows of them."""
    texts, tags = [], []
    for text, spans in examples:
        marks = np.zeros(len(text) + WINDOW, np.int64)
        for start, end, kind in spans:
            marks[start:end] = KINDS.index(kind) + 1
        for at in windows_of(text):
            texts.append(text[at : at + WINDOW])
            tags.append(marks[at : at + WINDOW])
        if len(texts) >= windows:
            break
    return Tagger().fit(_encode(texts), np.array(tags, np.int64).reshape(-1, WINDOW), steps)


def tagged_spans(tagger: Tagger, texts: list[str], batch: int = 512) -> list[list[Span]]:
    """Spans the tagger sees in each text, settled over all windows of the text.

    A span counts if it has the digits or the at sign its kind needs at the least.
    """
    places = [(i, at) for i, text in enumerate(texts) for at in windows_of(text)]
    marks: dict[int, dict[int, tuple[int, int]]] = {}
    for k in range(0, len(places), batch):
        some = places[k : k + batch]
        for (i, at), tags in zip(some, tagger.decode(_encode([texts[i][at : at + WINDOW] for i, at in some]))):
            own = marks.setdefault(i, {})
            for j in range(min(WINDOW, len(texts[i]) - at)):
                margin = min(j if at else WINDOW, WINDOW - 1 - j)
                if own.get(at + j, (-1, 0))[0] < margin:
                    own[at + j] = margin, int(tags[j])
    out: list[list[Span]] = [[] for _ in texts]
    for i, own in marks.items():
        begin = last = tag = 0
        for at, (_, now) in [*sorted(own.items()), (len(texts[i]) + 1, (0, 0))]:
            if tag and (now != tag or at != last + 1):
                kind, found = KINDS[tag - 1], texts[i][begin : last + 1]
                digits = sum(c in "0123456789" for c in found)
                if ("@" in found and "." in found) if kind == "email" else digits >= {"ip": 4, "card": 14, "phone": 10}[kind]:
                    out[i].append((begin, last + 1, kind))
                tag = 0
            if now and not tag:
                begin, tag = at, now
            last = at
    return out


def join_spans(certain: list[Span], seen: list[Span]) -> list[Span]:
    """All certain spans, and those seen by the tagger that touch none of them."""
    added = [s for s in seen if not any(s[0] < end and start < s[1] for start, end, _ in certain)]
    return sorted(certain + added, key=lambda s: (s[0], KINDS.index(s[2])))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def learn_tagger(docs: DataFrame, train_rows: int = 1500) -> Tagger:
    """A tagger trained on the certain spans of at most ``train_rows`` texts that hold a digit or an at sign."""
    sample = docs.select("text").filter(F.col("text").rlike("[0-9@]")).limit(train_rows).toPandas()["text"]
    return fit_tagger([(text, pattern_spans(text)) for text in sample])


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Personal data of every text.

    Takes doc_id and text; a null text has none. Returns one row per input row:
    doc_id, the certain spans' count by kind (n_email, n_ip, n_card, n_phone) and
    their digest base_sha256, and all spans as kind:start:end in characters.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        plain = [t or "" for t in texts]
        certain = [pattern_spans(t) for t in plain]
        rows = []
        for base, seen in zip(certain, tagged_spans(tagger, plain)):
            counts = [sum(s[2] == kind for s in base) for kind in KINDS]
            rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(join_spans(base, seen))))
        return pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets; n_chars follows the new text."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        out = []
        for text, seen in zip(texts, tagged_spans(tagger, [t or "" for t in texts])):
            for start, end, kind in reversed(_apart(join_spans(pattern_spans(text or ""), seen))):
                text = f"{text[:start]}<{kind}>{text[end:]}"
            out.append(text)
        return pd.Series(out, dtype=object)

    masked = docs.withColumn("text", mask("text"))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def _apart(spans: list[Span]) -> list[Span]:
    """``spans`` without overlaps: an overlapping one widens the span before it."""
    out: list[Span] = []
    for start, end, kind in spans:
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]), out[-1][2])
        else:
            out.append((start, end, kind))
    return out


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents."""
    docs = documents(spark, data_dir)
    return find_personal_data(docs, learn_tagger(docs))
