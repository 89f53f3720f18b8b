"""Finds phrases whose words stand together far more often than chance.

One count serves phrases of every length. Each word of a text opens a window of
five columns, the word and those that follow it, padded where its piece of text
ends. Only these longest windows are counted; ``ROLLUP`` then sums them over ever
shorter prefixes. A prefix of k words is a phrase of k words, and the empty prefix
counts all words of a language.

Windows are also padded from the first word, pair or triple of neighbours that is too
rare to be in a frequent phrase. That takes two passes before: one counts words and
pairs in a table of cells, the next counts triples of frequent pairs. Several may
share a cell, so its count is never too low, and no frequent phrase is lost.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscope.llm.common import documents, stored
from loanscope.llm.words import Words, mix, slices, windows

LONGEST = 5
#: Cells for rare words and pairs: a power of two from the first to the second, by the size of the corpus.
CELLS = (1 << 16, 1 << 27)
BLOCK = 4096
UNKNOWN_LANGUAGE = "und"

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_BETWEEN = _ENDS.copy()
_BETWEEN[[ord(" "), ord("\t")]] = True


def _is_set(bits: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1


class _Phrases:
    """Words of a slice of texts, their languages, and which words follow each other within a piece."""

    def __init__(self, texts: pa.Array, langs: pa.Array, cells: int):
        self.words = words = Words(texts, separators=_BETWEEN)
        coded = pc.fill_null(langs, UNKNOWN_LANGUAGE).dictionary_encode()
        self.languages = coded.dictionary
        self.lang = coded.indices.to_numpy()[words.owner]
        piece = np.cumsum(_ENDS[words.bytes])[words.starts]
        self.follows = (piece[1:] == piece[:-1]) & (words.owner[1:] == words.owner[:-1])
        salt = np.array([zlib.crc32(x.encode()) for x in coded.dictionary.to_pylist()], np.uint64)[self.lang]
        self.word_cells = (mix(words.hashes ^ salt) % np.uint64(cells)).astype(np.int64)
        self.pair_cells = (mix(windows(words.hashes, 2) ^ salt[1:]) % np.uint64(cells)).astype(np.int64)
        self.triple_cells = (mix(windows(words.hashes, 3) ^ salt[2:]) % np.uint64(cells)).astype(np.int64)

    def frequent_pairs(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are frequent, and which are followed by one that makes a frequent pair with them."""
        known = _is_set(bits, self.word_cells)
        return known, self.follows & known[1:] & known[:-1] & _is_set(bits, self.pair_cells)


def _phrases(batches, cells: int):
    for batch in batches:
        for at, texts in slices(batch.column("text")):
            yield _Phrases(texts, batch.column("lang").slice(at, len(texts)), cells)


def frequent_cells(texts: DataFrame, cells: int, least: int, pairs: Broadcast | None = None) -> np.ndarray:
    """Which cells hold words or pairs that occur ``least`` times or more together.

    With the result for ``pairs``, cells hold triples of two frequent pairs instead.

    Tasks count up to ``least`` only, in the smallest type that holds it: a sum of
    such counts reaches ``least`` just when the full sum does. The driver receives
    one bit a cell, 16 MB at most.
    """
    kind = np.min_scalar_type(least)

    def count(batches):
        totals = np.zeros(cells, np.int64)
        for phrases in _phrases(batches, cells):
            if pairs is None:
                used = np.concatenate((phrases.word_cells, phrases.pair_cells[phrases.follows]))
            else:
                goes_on = phrases.frequent_pairs(pairs.value)[1]
                used = phrases.triple_cells[goes_on[1:] & goes_on[:-1]]
            found, n = np.unique(used, return_counts=True)
            totals[found] = np.minimum(totals[found] + n, least)
        blocks = totals.astype(kind).reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        for at in range(0, len(used), 256):
            some = used[at : at + 256]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([blocks[b].tobytes() for b in some], pa.binary())], ["block", "counts"])

    def add(batches):
        """Add up the counts of each block of a partition, in the order that they come."""
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                total = totals.setdefault(block, np.zeros(BLOCK, kind))
                np.minimum(total.astype(np.int64) + np.frombuffer(counts, kind), least, out=total, casting="unsafe")
        bits = [np.packbits(total >= least).tobytes() for total in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(bits, pa.binary())], ["block", "bits"])

    counted = texts.mapInArrow(count, "block long, counts binary")
    summed = counted.repartition("block").mapInArrow(add, "block long, bits binary")
    frequent = np.zeros((cells // BLOCK, BLOCK // 8), np.uint8)
    for row in summed.collect():
        frequent[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return frequent.reshape(-1)


def longest_windows(texts: DataFrame, pairs: Broadcast, triples: Broadcast, cells: int) -> DataFrame:
    """Counts of the window that each word opens: lang, w1 to w5 (padded with empty text), n.

    A window ends before a rare word, pair or triple; one that opens with a rare word
    is empty, but still counted.
    """
    names = [f"w{k + 1}" for k in range(LONGEST)]

    def count(batches):
        for phrases in _phrases(batches, cells):
            spelled = phrases.words.spelled
            word = spelled.indices.to_numpy().astype(np.int32)
            known, goes_on = phrases.frequent_pairs(pairs.value)
            in_triple = _is_set(triples.value, phrases.triple_cells)
            # Column k + 1 leads by k words; a window that has ended stays padded.
            columns, is_open = [], known
            for k in range(LONGEST):
                if k:
                    is_open = is_open[:-1] & goes_on[k - 1 :]
                if k > 1:
                    is_open = is_open & in_triple[k - 2 :]
                column = np.full(len(word), len(spelled.dictionary), np.int32)
                column[: len(is_open)][is_open] = word[k:][is_open]
                columns.append(column)
            keys = ["lang", *names]
            counted = pa.table([phrases.lang, *columns], keys).group_by(keys).aggregate([([], "count_all")])
            spelling = pa.chunked_array([spelled.dictionary, pa.array([""], pa.large_string())]).combine_chunks()
            texts_of = [spelling.take(counted.column(n).combine_chunks()).cast(pa.string()) for n in names]
            langs = phrases.languages.take(counted.column("lang").combine_chunks())
            yield from pa.table([langs, *texts_of, counted.column("count_all")], [*keys, "n"]).to_batches(50_000)

    schema = ", ".join(["lang string", *(f"{n} string" for n in names), "n long"])
    return texts.mapInArrow(count, schema).groupBy("lang", *names).agg(F.sum("n").alias("n"))


def phrase_counts(counted: DataFrame, least: int) -> DataFrame:
    """Roll windows up to phrases that occur ``least`` times or more: lang, length, words, n.

    Length 0 is the number of all words of a language.
    """
    names = counted.columns[1:-1]
    rolled = counted.rollup("lang", *names).agg(F.grouping_id().alias("left_out"), F.sum("n").alias("n"))
    rolled = rolled.withColumn("length", LONGEST - F.bit_count("left_out")).where("length >= 0")
    words = F.slice(F.array(*names), 1, F.col("length"))
    whole = (F.col("length") == 0) | ((F.col("n") >= least) & (F.element_at(F.array(*names), F.greatest("length", F.lit(1))) != ""))
    return rolled.where(whole).select("lang", "length", words.alias("words"), "n")


def _spelled(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def mine_collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The strongest phrases of two to five words in each language.

    Takes text and lang. Texts are lower-cased (A-Z) and end a piece at any of
    ``.,;:!?`` and line ends; phrases lie within pieces. A phrase must occur
    ``least`` times. It is cut in two where that makes its words least surprising
    together, giving ``score``: 1000 times how much more often both parts stand
    together than they would by chance, rounded down. A phrase goes if a longer one
    holds it and is as frequent. Returns per language the first ``top`` phrases:
    lang, rank, phrase, a (times found), l, r (of its parts), n (words of the
    language), score. Equal scores are ordered by a, then by phrase.

    A null lang is ``und``; null and empty texts have no words; repeated rows count
    each; other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select("text", "lang")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = min(max(CELLS[0], 1 << math.ceil(math.log2(size / 200 + 1))), CELLS[1])
    share = docs.sparkSession.sparkContext.broadcast
    pairs = share(frequent_cells(texts, cells, least))
    triples = share(frequent_cells(texts, cells, least, pairs))
    counts = stored(phrase_counts(longest_windows(texts, pairs, triples, cells), least), "phrase-counts")
    totals = counts.where("length = 0").select("lang", F.col("n").alias("n"))
    phrases = counts.where("length > 0").select("lang", "length", "words", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"))
    candidates = phrases.where("length > 1")

    inside = F.flatten(
        F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda m: F.transform(F.sequence(F.lit(1), F.col("length") - m + 1), lambda s: _spelled(F.col("words"), s, m)))
    )
    covered = candidates.where("length > 2").select("lang", F.explode(inside).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    candidates = candidates.join(covered, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")

    cuts = candidates.select("lang", "length", "words", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _spelled(F.col("words"), 1, F.col("k")).alias("first"), _spelled(F.col("words"), F.col("k") + 1, F.col("length") - F.col("k")).alias("rest")
    )
    scored = (
        cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
        .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
        .join(totals, "lang")
        # Products have up to 38 digits.
        .withColumn("score", F.expr("(1000 * CAST(a AS DECIMAL(15, 0)) * CAST(n AS DECIMAL(16, 0))) div (CAST(l AS DECIMAL(15, 0)) * CAST(r AS DECIMAL(15, 0)))"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    # The first of each of many groups come before the first of a language, so no task sorts all its phrases.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = scored.withColumn("deal", F.pmod(F.xxhash64("phrase"), F.lit(200)))
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "deal").orderBy(*order))).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language that occur 100 times or more in the documents."""
    return mine_collocations(documents(spark, data_dir))
