"""Counts the tokens of texts without ever keeping the tokens.

A piece tokenizer starts a new piece at every space that follows another
character. Such a space is a safe boundary: the tokens of a text are those of
the stretches between them, so texts of any length are cut there, each distinct
stretch of a batch is encoded once, and only its number of tokens is kept.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loanscope.llm.common import documents
from loanscope.llm.words import slices

#: The sign that stands for a space inside pieces.
SPACE = "▁"
#: Stretches whose lengths a worker remembers; about 50 MB.
REMEMBERED = 400_000
#: Bytes of text encoded at once.
BATCH_BYTES = 4_000_000
#: Characters above which one stretch is cut again, at characters that never share a piece.
LONG_STRETCH = 20_000


class _Counter:
    """Token counts of one model, with those of stretches met before."""

    def __init__(self, model: str):
        self.model = SentencePieceProcessor(model_file=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size()) if not self.model.is_byte(i)]
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
            raise ValueError("this model has pieces with a space inside, so texts can't be cut at spaces")
        shared = set().union(*(piece for piece in pieces if len(piece) > 1))
        alone = [c for c in map(chr, range(128)) if c not in shared]
        self.alone = re.compile(f"(?<=[{re.escape(''.join(alone))}])") if alone else None
        # After a character that never shares a piece, the rest is encoded as at any other place.
        self.lead = alone[0] if alone else ""
        self.lead_tokens = self._plain([self.lead])[0]
        self.known: dict[str, int] = {"": self._plain(["a "])[0] - self._plain(["a"])[0]}  # a space at the end of a text

    def _plain(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def _long(self, stretch: str) -> int:
        """Tokens of a very long stretch, cut behind characters that stand alone in every piece."""
        parts, size = [[]], 0
        for part in self.alone.split(stretch) if self.alone else [stretch]:
            if size > LONG_STRETCH:
                parts.append([])
                size = 0
            parts[-1].append(part)
            size += len(part)
        first, *rest = ("".join(p) for p in parts)
        return self._plain([first])[0] + sum(n - self.lead_tokens for n in self._plain([self.lead + r for r in rest]))

    def lengths(self, stretches: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known = {"": self.known[""]}
        fresh = [s for s in stretches if s not in self.known]
        short = [s for s in fresh if len(s) <= LONG_STRETCH]
        self.known.update(zip(short, self._plain(short)))
        found = {s: self._long(s) for s in fresh if len(s) > LONG_STRETCH}  # not worth remembering
        return np.array([found[s] if s in found else self.known[s] for s in stretches], np.int64)


@cache
def _counter(model: str) -> _Counter:
    """The counter of file ``model``, read once a worker."""
    return _Counter(model)


def text_tokens(texts: pa.Array, model: str) -> np.ndarray:
    """Number of tokens of each text, without begin and end tokens; null and empty texts have none."""
    spaced = pc.fill_null(texts, "").cast(pa.large_string())
    empty = pc.equal(spaced, "").to_numpy(zero_copy_only=False)
    # Of several spaces in a row only the first is a boundary; the others stay with what follows.
    for pattern, by in (("  ", f" {SPACE}"), (f"{SPACE} ", 2 * SPACE)):
        spaced = pc.replace_substring(spaced, pattern, by)
    spaced = pc.replace_substring_regex(spaced, r"\A ", SPACE)
    stretches = pc.split_pattern(spaced, " ")
    coded = pc.dictionary_encode(stretches.flatten())
    each = _counter(model).lengths(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
    total = np.concatenate(([0], np.cumsum(each)))
    bounds = np.asarray(stretches.offsets) - stretches.offsets[0].as_py()
    return np.where(empty, 0, np.diff(total[bounds]))


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Size of every document in bytes and tokens: doc_id, n_bytes, n_tokens, over_limit.

    Takes doc_id and text, and ``model``, a sentencepiece file that every worker
    can read. Texts are encoded in slices of about equal bytes. A null text is
    empty and has no tokens; repeated rows are counted each; an empty table gives
    no rows; other columns are left out.
    """
    kind = dict(docs.select("doc_id").dtypes)["doc_id"]

    def count(batches):
        for batch in batches:
            lengths = [text_tokens(texts, model) for _, texts in slices(batch.column("text"), BATCH_BYTES)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(np.concatenate([np.zeros(0, np.int64), *lengths]))], ["doc_id", "n_bytes", "n_tokens"]
            )

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = sized.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of all documents, and which exceed a training sequence of 4096 tokens."""
    return count_tokens(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
