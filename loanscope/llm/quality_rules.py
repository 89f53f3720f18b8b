"""Filters documents by a cascade of cheap quality rules.

Each rule rejects some documents at some cost. Both are measured on a bounded
sample, and the rules run in order of rejections per second, each only on the
documents that all rules before it passed. The verdict, that no rule rejects, is
the same in any order; only the time differs.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanscope.llm.common import documents
from loanscope.llm.words import Words, per_text_sum, slices, windows

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LETTERS = np.isin(np.arange(256), list(range(65, 91)) + list(range(97, 123)) + list(range(128, 256)))
_UPPER = np.isin(np.arange(256), range(65, 91))
_SHOUT = np.isin(np.arange(256), list(b"!?"))

#: Marks the texts of a slice that a rule rejects.
Rule = Callable[[Words], np.ndarray]


def _share(words: Words, table: np.ndarray) -> np.ndarray:
    """Bytes of a kind per byte of words."""
    counted = per_text_sum(table[words.bytes].astype(np.int64), words.offsets)
    return counted / np.maximum(per_text_sum(words.in_word.astype(np.int64), words.offsets), 1)


def repeated_words(words: Words, size: int) -> np.ndarray:
    """Words per text that lie in a window of ``size`` words found twice or more in the text."""
    hashes = windows(words.hashes, size)
    at = np.arange(len(hashes))
    valid = at[words.owner[at] == words.owner[at + size - 1]] if len(at) else at
    order = np.lexsort((hashes[valid], words.owner[valid]))
    at, value = valid[order], hashes[valid][order]
    owner = words.owner[at]
    equal = (value[1:] == value[:-1]) & (owner[1:] == owner[:-1])
    twice = np.concatenate(([False], equal)) | np.concatenate((equal, [False])) if len(at) else np.zeros(0, bool)
    cover = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + size, -1)
    return per_text_sum((np.cumsum(cover[:-1]) > 0).astype(np.int64), words.first)


def duplicate_lines(words: Words) -> np.ndarray:
    """Lines per text that hold a word and equal an earlier line of the text."""
    breaks = np.flatnonzero(words.bytes == 10)
    starts = np.sort(np.concatenate((words.offsets[:-1], breaks + 1)))
    owner = np.searchsorted(words.offsets, starts, side="right") - 1
    # A break that ends a text begins an empty line, which counts for nothing.
    starts, owner = starts[starts < len(words.bytes)], owner[starts < len(words.bytes)]
    ends = np.minimum(np.append(starts[1:], len(words.bytes)), words.offsets[owner + 1])
    ends = np.where((ends > starts) & np.isin(ends - 1, breaks), ends - 1, ends)
    holds = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, owner = starts[holds], ends[holds], owner[holds]
    hashes = words.span_hashes(starts, ends)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    return np.bincount(owner[1:][again], minlength=words.n_texts)


RULES: dict[str, Rule] = {
    "symbols": lambda words: _share(words, _SYMBOLS) > 0.1,
    "few_letters": lambda words: _share(words, _LETTERS) < 0.5,
    "shouting": lambda words: (_share(words, _UPPER) > 0.5) & (_share(words, _SHOUT) > 0.05),
    "long_words": lambda words: per_text_sum(words.in_word.astype(np.int64), words.offsets) > 40 * np.maximum(words.counts, 1),
    "repeated_lines": lambda words: 2 * duplicate_lines(words) > per_text_sum((words.bytes == 10).astype(np.int64), words.offsets) + 2,
}


def order_rules(sample: pa.Array, rules: dict[str, Rule]) -> list[str]:
    """Names of ``rules`` by rejections per second on ``sample``, most first."""
    rate = {}
    for name, rule in rules.items():
        began, rejected = time.perf_counter(), 0
        for _, texts in slices(sample):
            rejected += int(rule(Words(texts, lower=False)).sum())
        rate[name] = rejected / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=lambda name: (-rate[name], name))


def apply_rules(texts: pa.Array, rules: list[Rule]) -> np.ndarray:
    """True for the texts that no rule rejects; each rule sees only what passed the ones before."""
    alive = np.arange(len(texts))
    for rule in rules:
        if not len(alive):
            break
        alive = alive[~rule(Words(texts.take(pa.array(alive)), lower=False))]
    passed = np.zeros(len(texts), bool)
    passed[alive] = True
    return passed


def filter_by_rules(docs: DataFrame, rules: dict[str, Rule] | None = None, sample_rows: int = 500, window: int = 8) -> DataFrame:
    """Text measures of every document and whether it passes the rules.

    Takes doc_id and text; a null text has no words. Base rules reject fewer than
    20 words, or more than 30 percent of words in repeated windows of ``window``
    words. The cascade orders ``rules`` on at most ``sample_rows`` texts. Returns
    one row per input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed and kept.
    """
    rules = RULES if rules is None else rules
    sample = docs.select("text").limit(sample_rows).toArrow()["text"].combine_chunks()
    ordered = [rules[name] for name in order_rules(sample, rules)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                words = Words(texts, lower=False)
                letters = words.in_word & ((words.bytes & 0xC0) != 0x80)
                repeated = repeated_words(words, window)
                failed = (words.counts < 20) | (100 * repeated > 30 * words.counts)
                kept = np.zeros(len(texts), bool)
                passed = np.flatnonzero(~failed)
                kept[passed] = apply_rules(texts.take(pa.array(passed)), ordered)
                columns = {
                    "n_words": words.counts,
                    "word_chars": per_text_sum(letters.astype(np.int64), words.offsets),
                    "n_symbols": per_text_sum(_SYMBOLS[words.bytes].astype(np.int64), words.offsets),
                    "n_dup_lines": duplicate_lines(words),
                    "n_repeat_words": repeated,
                }
                arrays = [batch.column("doc_id").slice(at, len(texts)), *(pa.array(x.astype(np.int64)) for x in columns.values()), pa.array(failed), pa.array(kept)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *columns, "base_failed", "kept"])

    kind = dict(docs.select("doc_id").dtypes)["doc_id"]
    measures = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, {measures}, base_failed boolean, kept boolean")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts of all documents."""
    return filter_by_rules(documents(spark, data_dir))
