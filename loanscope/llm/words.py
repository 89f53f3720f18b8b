"""Vectorised words of many texts at once.

A batch of texts is one UTF-8 byte buffer; words, their hashes and the lines
they stand in are found with array operations over the whole buffer, so a
task needs no Python loop over words. Memory stays bounded because callers
take the texts of an Arrow batch in slices of a quarter of a megabyte.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

SLICE_BYTES = 250_000

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_CODES = np.random.Generator(np.random.PCG64(20240601)).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n + n // 4, SLICE_BYTES + SLICE_BYTES // 4)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


class Words:
    """Words of a slice of texts; a null text has none.

    ``first[i]:first[i + 1]`` are the positions of text i's words in ``starts``,
    ``ends`` (byte positions) and ``hashes``. ``separators`` marks the bytes that
    stand between words.
    """

    def __init__(self, texts: pa.Array, lower: bool = True, separators: np.ndarray = _SPACE):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and len(offsets) else np.zeros(0, np.uint8)
        self.n_texts = len(texts)
        self.offsets = offsets - offsets[0]
        self.bytes = _LOWER[data] if lower else data
        self.in_word = ~separators[data]
        n = len(data)
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], self.in_word))
        after = np.concatenate((self.in_word, [False]))
        self.starts = np.flatnonzero(after & (~before | edge))
        self.ends = np.flatnonzero(before & (~after | edge))
        self.first = np.searchsorted(self.starts, self.offsets)

    @cached_property
    def _sums(self) -> np.ndarray:
        up, _ = _Powers.get(len(self.bytes) + 1)
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[self.bytes] * up[: len(self.bytes)], dtype=np.uint64)))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
        _, down = _Powers.get(len(self.bytes) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    @cached_property
    def spelled(self) -> pa.DictionaryArray:
        """The words themselves, each distinct one stored once."""
        offsets = np.concatenate((np.zeros(1, np.int64), np.cumsum(self.ends - self.starts)))
        letters = pa.py_buffer(np.ascontiguousarray(self.bytes[self.in_word]))
        return pa.Array.from_buffers(pa.large_string(), len(self.starts), [None, pa.py_buffer(offsets), letters]).dictionary_encode()

    @cached_property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    @cached_property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(self.n_texts), self.counts)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive values from each position that has so many."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * _MIX + hashes[k : k + n]
    return mix(out)


def per_text_sum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each i."""
    sums = np.concatenate((np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)))
    return sums[first[1:]] - sums[first[:-1]]


_KEPT: dict = {}


def kept_for_stage() -> dict:
    """What the tasks of one stage share in a worker, such as models and texts met before.

    Workers stay for later stages, so a task of another stage finds it empty.
    """
    task = TaskContext.get()
    stage = task.stageId() if task else None
    if _KEPT.get("stage") != stage:
        _KEPT.clear()
        _KEPT["stage"] = stage
    return _KEPT


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``most`` bytes; one longer text is a slice of its own.

    Memory that a finished batch or another stage no longer needs goes back to the
    system, as workers stay for later stages.
    """
    kept_for_stage()
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    at, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield at, texts.slice(at, i - at)
            at, total = i, 0
        total += int(size)
    if at < len(texts):
        yield at, texts.slice(at)
    pa.default_memory_pool().release_unused()
