"""Packs tokenized documents into as few training sequences as possible.

Only the lengths of documents matter for packing, and there are at most as many
lengths as a sequence has tokens. So the documents are counted by length in
Spark, the counts are packed as classes (a table of bounded size at any number
of documents), and every document then looks up its place by its number within
its length.

Packing first applies the dominance rule of Martello and Toth: where some set
of at most three documents is at least as good as every other set with one of
them, the set is fixed for good and the instance shrinks.
What no rule decides is packed best-fit, longest first.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanscope.llm.common import documents, numbered, stored
from loanscope.llm.words import kept_for_stage, slices

#: One step of a packing plan: ``count`` documents of ``length`` go, one each, to
#: sequences from ``sequence`` on, at ``offset``.
Step = tuple[int, int, int, int]


def plan_packing(counts: dict[int, int], capacity: int) -> tuple[list[Step], int]:
    """Place ``counts`` documents by length into sequences of ``capacity``: steps and the number of sequences."""
    left = {length: n for length, n in counts.items() if n > 0}
    lengths = sorted(left)
    steps: list[Step] = []
    used = 0

    def take(length: int, n: int) -> None:
        left[length] -= n
        if not left[length]:
            del left[length]
            lengths.pop(bisect_left(lengths, length))

    def fix(members: tuple[int, ...], n: int) -> None:
        nonlocal used
        offset = 0
        for length in members:
            steps.append((length, n, used, offset))
            offset += length
            take(length, n)
        used += n

    def largest(most: int, spare: dict[int, int]) -> int | None:
        """Longest length up to ``most`` that has documents beyond those in ``spare``."""
        at = bisect_right(lengths, most) - 1
        while at >= 0 and left[lengths[at]] <= spare.get(lengths[at], 0):
            at -= 1
        return lengths[at] if at >= 0 else None

    def dominant(length: int) -> tuple[int, ...] | None:
        """A set with ``length`` that no other set with it can beat, if a rule proves one.

        Another set is beaten if its members fit in the places of this one's.
        """
        room = capacity - length
        one = largest(room, {length: 1})
        if one is None or one == room:
            return (length,) if one is None else (length, one)
        smallest = [x for x in lengths[:3] for _ in range(min(left[x] - (x == length), 3))][:3]
        if len(smallest) < 2 or smallest[0] + smallest[1] > room:
            return length, one  # only one more fits
        two = largest(room - one, {length: 1, one: 1 + (one == length)})
        if (len(smallest) < 3 or sum(smallest) > room) and two is not None and two >= (largest(room // 2, {length: 1}) or 0):
            return length, one, two  # at most two more fit, and of any two the shorter is no longer than this one
        return None

    for length in sorted(left, reverse=True):
        while length in left and (members := dominant(length)):
            fix(members, min(left[x] // members.count(x) for x in members))

    # Best fit: open sequences are kept by free room, as runs of neighbouring sequences.
    rooms: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in runs:
                insort(rooms, room)
                runs[room] = []
            runs[room].append((first, n))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                full, rest = divmod(n, each)
                for k in range(each if full else 0):
                    steps.append((length, full, used, k * length))
                put(capacity - each * length, used, full)
                used += full
                for k in range(rest):
                    steps.append((length, 1, used, k * length))
                if rest:
                    put(capacity - rest * length, used, 1)
                    used += 1
                break
            room = rooms[at]
            first, free = runs[room].pop()
            if not runs[room]:
                del runs[room]
                rooms.pop(at)
            filled = min(n, free)
            steps.append((length, filled, first, capacity - room))
            put(room - length, first, filled)
            put(room, first + filled, free - filled)
            n -= filled
    return steps, used


#: Memory for the stretches of text, with their ids, that a worker remembers.
_KNOWN_BYTES = 48_000_000
#: Bytes of text taken at once; in more text, more stretches return.
BATCH_BYTES = 4_000_000
#: Words tokenized as one text.
_WORDS_AT_ONCE = 50


#: Where a stretch ends inside a word: before a sign, and after one that is no apostrophe.
#: Bars are left alone, as special tokens like <|endoftext|> hold them.
_EDGES = (r"([A-Za-z0-9])([!-/:-@\[-`{}~])", r"([!-&(-/:-@\[-`{}~])([A-Za-z0-9])")


def _joined(ids: np.ndarray, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``ids[first[i]:first[i + 1]]`` of all i in ``rows`` in a row, and where each begins."""
    sizes = np.diff(first)[rows]
    begin = np.concatenate(([0], np.cumsum(sizes)))
    return ids[np.repeat(first[rows] - begin[:-1], sizes) + np.arange(begin[-1])], begin


class _Encoder:
    """A tokenizer with the stretches it met before; the ids of ``texts[i]`` are ``ids[first[i]:first[i + 1]]``."""

    def __init__(self, name: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.model = Tokenizer.from_file(name)
        vocabulary = self.model.get_vocab()
        suffix = getattr(self.model.model, "end_of_word_suffix", None)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that end a word
        self.closes[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.texts = pa.array([], pa.large_string())
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.met = np.zeros(0, np.int64)  # batches that held each stretch

    def _tokenized(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), 1_000):
            some = texts.slice(at, 1_000).to_numpy(zero_copy_only=False).tolist()
            yield from (np.array(e.ids, np.uint32) for e in self.model.encode_batch_fast(some, add_special_tokens=False))

    def _learn(self, fresh: pa.Array) -> np.ndarray:
        """Tokenize ``fresh`` and remember it; returns the order in which it was added.

        Words of letters are tokenized many at once, as each ends with a closing token.
        """
        letters = pc.utf8_is_alpha(fresh).to_numpy(zero_copy_only=False)
        words, alone = np.flatnonzero(letters), [np.flatnonzero(~letters)]
        order, ids, sizes = [], [self.ids], [np.diff(self.first)]
        bounds = np.append(np.arange(0, len(words), _WORDS_AT_ONCE), len(words))
        groups = pc.binary_join(pa.LargeListArray.from_arrays(bounds, fresh.take(words)), pa.scalar(" ", pa.large_string()))
        for at, found in zip(bounds, self._tokenized(groups)):
            group, ends = words[at : at + _WORDS_AT_ONCE], np.flatnonzero(self.closes[found]) + 1
            if len(ends) == len(group):
                order.append(group)
                ids.append(found)
                sizes.append(np.diff(ends, prepend=0))
            else:  # the tokenizer splits some of these words
                alone.append(group)
        others = list(self._tokenized(fresh.take(np.concatenate(alone))))
        ids += others
        sizes.append(np.array([len(x) for x in others], np.int64))
        added = np.concatenate(order + alone)
        self.texts = pa.concat_arrays([self.texts, fresh.take(added)])
        self.ids, self.first = np.concatenate(ids), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
        self.met = np.append(self.met, np.zeros(len(added), np.int64))
        return added

    def _forget(self) -> None:
        """Keep the stretches met most often, in half of the memory."""
        order = np.argsort(-self.met, kind="stable")
        size = pc.binary_length(self.texts).to_numpy() + 4 * np.diff(self.first) + 24
        kept = order[np.cumsum(size[order]) <= _KNOWN_BYTES // 2]
        self.texts, self.met = self.texts.take(kept), self.met[kept] // 2
        self.ids, self.first = _joined(self.ids, self.first, kept)

    def rows(self, stretches: pa.Array) -> np.ndarray:
        """Where each of these distinct stretches stands; those met before are not tokenized again."""
        if self.texts.nbytes + self.ids.nbytes + 16 * len(self.texts) > _KNOWN_BYTES:
            self._forget()
        rows = pc.fill_null(pc.index_in(stretches, self.texts), -1).to_numpy().astype(np.int64)
        fresh, before = np.flatnonzero(rows < 0), len(self.texts)
        if len(fresh):
            added = self._learn(stretches.take(fresh))
            rows[fresh[added]] = np.arange(before, len(self.texts))
        self.met[rows] += 1
        return rows


def _encoder(name: str) -> _Encoder:
    """The encoder of file ``name``, read once a worker and stage."""
    kept = kept_for_stage()
    if name not in kept:
        kept[name] = _Encoder(name)
    return kept[name]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's token ids and ``end_id``, cut every ``capacity``: doc_id, piece, start, length, ids_crc32, part.

    The tokenizer drops white space and always starts a new token
    between a letter or digit and a sign (but not after an apostrophe, as in
    "it's"). Its ids for a text are therefore those of these stretches in order,
    and a stretch that returns, whatever stands around it, is tokenized once.
    """

    def cut(batches):
        part = TaskContext.get().partitionId()
        for batch in batches:
            for at, texts in slices(batch.column("text"), BATCH_BYTES):
                spaced = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), "\n", " ")
                for edge in _EDGES:
                    spaced = pc.replace_substring_regex(spaced, edge, r"\1 \2")
                stretches = pc.split_pattern(spaced, " ")
                coded = pc.dictionary_encode(stretches.flatten())
                encoder = _encoder(tokenizer)
                known = encoder.rows(coded.dictionary)
                stream, begin = _joined(encoder.ids, encoder.first, known[coded.indices.to_numpy()])
                bounds = begin[np.asarray(stretches.offsets) - stretches.offsets[0].as_py()]
                rows = []
                for i in range(len(texts)):
                    own = np.append(stream[bounds[i] : bounds[i + 1]], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        some = own[start : start + capacity]
                        rows.append((i, piece, start, len(some), zlib.crc32(some.tobytes())))
                index, piece, start, length, crc = (np.array(x) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)).take(pa.array(index)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc), pa.array(np.full(len(index), part, np.int32))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part"],
                )

    kind = dict(docs.select("doc_id").dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Place every document in a training sequence of at most ``capacity`` tokens.

    Takes doc_id and text; a null text is empty and holds the end token alone.
    Only documents longer than a sequence are cut. Each input row is packed,
    repeated rows too; an empty table gives no rows. Returns per piece: doc_id,
    piece, start (tokens before it), length, ids_crc32, sequence_id and offset.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity), "packing-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    steps, _ = plan_packing(counts, capacity)
    table = pd.DataFrame(np.array(steps, np.int64).reshape(-1, 4), columns=["length", "n", "sequence", "offset"]).sort_values("length", kind="stable")
    before = table.groupby("length")["n"].cumsum() - table["n"]
    lengths, places = table["length"].to_numpy(), before.to_numpy()
    sequences, offsets = table["sequence"].to_numpy(), table["offset"].to_numpy()
    first = np.searchsorted(lengths, np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, position: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for size, rows in length.groupby(length).indices.items():
            low, high = first[size], first[size + 1]
            number = position.to_numpy()[rows]
            step = low + np.searchsorted(places[low:high], number, side="right") - 1
            out[rows, 0] = sequences[step] + number - places[step]
            out[rows, 1] = offsets[step]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = numbered(pieces, "length", ["doc_id", "piece", "ids_crc32"]).withColumn("place", place("length", "position"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
