"""Finds benchmark questions in documents, also with changed numbers and names.

Texts become templates: numbers, names and the units after numbers are replaced
by typed placeholders. Windows of template words are hash-joined between
documents and benchmark items. A document holds an item if most of the item's
windows occur in it and the placeholders stand for consistent values: wherever
the item repeats a value, the document repeats one too. Windows of placeholders alone,
as in lists of numbers, must have the item's own values.

Capitals show names only inside sentences, so texts are read in three ways: with no
names, which finds copies in any letter case; with names inside sentences; and
with the words that open sentences as names too. In the last way an item's opening
word may change only if the item itself shows that it is a name.

A bit table of fixed size over the benchmark's windows keeps other windows from
being shuffled; the exact join follows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.common import documents, stored
from loanscope.llm.words import Words, mix, slices, windows
from loanscope.sources.tables import read_table

#: Units that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb lbs oz ml l kb mb gb tb s sec min h hr hrs hour hours minute minutes second seconds day days week weeks "
    "month months year years dollar dollars cent cents euro euros pound pounds percent degrees meter meters metre metres mile miles kilometers kilograms grams"
).split()
FILTER_BITS = 22
_DIGIT = np.isin(np.arange(256), range(48, 58))
_UPPER = np.isin(np.arange(256), range(65, 91))
_SMALL = np.isin(np.arange(256), range(97, 123))
_PART = _DIGIT | _UPPER | _SMALL | (np.arange(256) >= 128)
_STOP = np.isin(np.arange(256), list(b".!?:;\n"))
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (101, 102, 103))
#: What counts as a name in each reading of a text.
NO_NAMES, INNER_NAMES, ALL_NAMES = range(3)
_READING = np.array([0x5851F42D4C957F2D, 0, 0x14057B7EF767814F], np.uint64)  # keeps the windows of readings apart


class Templates:
    """Words of a slice of texts with their ``values`` (hashes), their ``owner`` and what they can stand for."""

    def __init__(self, texts: pa.Array):
        raw = Words(texts, lower=False)
        data, n = raw.bytes, len(raw.bytes)
        part = _PART[data]
        if n > 2:  # a point or comma between digits belongs to the number
            part[1:-1] |= np.isin(data[1:-1], list(b".,")) & _DIGIT[data[:-2]] & _DIGIT[data[2:]]
        plain = np.where(part, data, 32).astype(np.uint8)
        accented = np.flatnonzero(data[:-1] == 0xC3) + 1  # Latin letters of two bytes, capitals first
        capital = accented[(data[accented] < 0x9F) & (data[accented] != 0x97)]
        plain[capital] += 0x20
        small = _SMALL[data]
        small[np.setdiff1d(accented, capital) - 1] = True
        clean = Words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(raw.offsets.astype(np.int64)), pa.py_buffer(plain)))
        starts, ends, owner, values = clean.starts, clean.ends, clean.owner, clean.hashes
        number = _DIGIT[data[starts]] if n else np.zeros(0, bool)
        titled = _UPPER[data[starts]] & (ends - starts > 1) & small[np.minimum(starts + 1, n - 1)] if n else number
        stops = np.concatenate(([0], np.cumsum(_STOP[data] & ~part)))
        opens = np.ones(len(starts), bool)  # first word of a sentence
        opens[1:] = (owner[1:] != owner[:-1]) | (stops[starts[1:]] > stops[ends[:-1]])
        unit = np.zeros(len(starts), bool)
        unit[1:] = number[:-1] & (owner[1:] == owner[:-1]) & np.isin(values[1:], _UNIT_HASHES)
        self.values, self.owner, self.number, self.unit = values, owner, number, unit
        self.titled, self.name, self.opener = titled, titled & ~opens, titled & opens

    def known_openers(self) -> np.ndarray:
        """Words opening a sentence that their text shows to be names: they are one inside a sentence, or open several and are never written small."""
        keys = mix(self.values + self.owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        opening, counts = np.unique(keys[self.opener], return_counts=True)
        repeated = np.setdiff1d(opening[counts > 1], keys[~self.titled])
        return self.opener & (np.isin(keys, keys[self.name]) | np.isin(keys, repeated))

    def windows(self, size: int, reading: int) -> tuple[np.ndarray, ...]:
        """Hash, first word (counted in its text), text and place among the template words of every window; and the template words' positions."""
        name = (np.zeros(len(self.name), bool), self.name, self.titled)[reading]
        words = np.where(self.number, _NUMBER, np.where(name, _NAME, np.where(self.unit, _UNIT, self.values)))
        kept = np.ones(len(words), bool)  # a name of several words is one placeholder, with the value of its first word
        if reading != NO_NAMES:
            kept[1:] = ~(self.name[1:] & self.name[:-1])
        kept = np.flatnonzero(kept)
        owner = self.owner[kept]
        hashes = windows(words[kept], size)
        if len(hashes):  # without a literal word, a window is known by its values alone
            literal = np.concatenate(([0], np.cumsum(words[kept] == self.values[kept])))
            hashes = np.where(literal[size:] == literal[:-size], windows(self.values[kept], size), hashes)
        hashes = hashes ^ _READING[reading]
        at = np.arange(len(hashes))
        at = at[owner[at] == owner[at + size - 1]] if len(at) else at
        return hashes[at], at - np.searchsorted(owner, owner[at]), owner[at], at, kept


_UNIT_HASHES = Words(pa.array([" ".join(UNITS)])).hashes


def template_windows(table: DataFrame, key: str, size: int, wanted: np.ndarray | None = None) -> DataFrame:
    """Windows of every text in every reading: key, reading, window, place, slots (values of its placeholders) and fixed.

    With ``wanted`` only windows in those bits are given. Without it the texts are
    benchmark items: ``fixed`` marks opening words that must stay as they are, and
    openings are read as names only in items with an opening word that may change.
    """

    def cut(batches):
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                templates = Templates(texts)
                known = templates.known_openers() if wanted is None else templates.opener
                for reading in (NO_NAMES, INNER_NAMES, ALL_NAMES):
                    hashes, place, owner, start, kept = templates.windows(size, reading)
                    if wanted is not None:
                        bit = mix(hashes) >> np.uint64(64 - FILTER_BITS)
                        keep = (wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    else:
                        keep = np.isin(owner, templates.owner[known]) | (reading != ALL_NAMES)
                    hashes, place, owner, start = hashes[keep], place[keep], owner[keep], start[keep]
                    words = kept[(start[:, None] + np.arange(size)).ravel()]
                    opener = templates.opener[words] & (reading == ALL_NAMES)
                    slot = templates.number[words] | templates.unit[words] | (templates.name[words] & (reading != NO_NAMES)) | opener
                    slots = np.where(slot, templates.values[words], np.uint64(0)).view(np.int64)
                    offsets = pa.array(np.arange(0, len(slots) + 1, size, dtype=np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(key).slice(at, len(texts)).take(pa.array(owner)),
                            pa.array(np.full(len(hashes), reading, np.int32)),
                            pa.array(hashes.view(np.int64)),
                            pa.array(place.astype(np.int32)),
                            pa.ListArray.from_arrays(offsets, pa.array(slots)),
                            pa.ListArray.from_arrays(offsets, pa.array(opener & ~known[words])),
                        ],
                        [key, "reading", "window", "place", "slots", "fixed"],
                    )

    kind = dict(table.select(key).dtypes)[key]
    return table.select(key, "text").mapInArrow(cut, f"{key} {kind}, reading int, window long, place int, slots array<long>, fixed array<boolean>")


def _bit_table(items: DataFrame) -> np.ndarray:
    """Bits of the windows that occur in the benchmark; its size is fixed whatever the benchmark's."""

    def mark(batches):
        bits = np.zeros(1 << FILTER_BITS, np.uint8)
        for batch in batches:
            bits[mix(batch.column("window").to_numpy().view(np.uint64)) >> np.uint64(64 - FILTER_BITS)] = 1
        packed = np.packbits(bits, bitorder="little").reshape(-1, 1024)
        used = np.flatnonzero(packed.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([packed[i].tobytes() for i in used], pa.binary())], ["page", "bits"])

    table = np.zeros((1 << FILTER_BITS) // 8, np.uint8).reshape(-1, 1024)
    for page in items.select("window").mapInArrow(mark, "page long, bits binary").distinct().toLocalIterator():
        table[page["page"]] |= np.frombuffer(page["bits"], np.uint8)
    return table.ravel()


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 5, percent: int = 80) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id and coverage (share of the item's windows).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item counts as
    found if in one reading at least ``percent`` percent of its distinct windows occur
    with consistent placeholder values; coverage is that of the best reading. Null and empty texts, rows without an id, and
    items shorter than a window match nothing. Repeated rows give no repeated pairs.
    """
    items = stored(template_windows(benchmark.filter("item_id is not null"), "item_id", window), "benchmark-windows")
    sizes = items.groupBy("item_id", "reading").agg(F.countDistinct("window").alias("windows"))
    found = template_windows(docs.filter("doc_id is not null"), "doc_id", window, _bit_table(items)).drop("reading", "fixed")
    own = items.select("item_id", "reading", "window", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"), "fixed")
    met = found.join(own, "window").filter("not exists(arrays_zip(fixed, item_slots, slots), x -> x.fixed and x.item_slots != x.slots)")
    # Windows at one distance between document and item belong to one occurrence.
    occurrence = ["doc_id", "item_id", "reading", "shift"]
    met = stored(met.withColumn("shift", F.col("place") - F.col("item_place")).drop("fixed"), "benchmark-matches")
    values = met.select(*occurrence, F.explode(F.arrays_zip(F.col("item_slots").alias("theirs"), F.col("slots").alias("ours"))).alias("v"))
    values = values.filter("v.theirs != 0").select(*occurrence, "v.theirs", "v.ours").distinct()
    torn = values.groupBy(*occurrence, "theirs").count().filter("count > 1").select(*occurrence).distinct()
    steady = met.join(torn, occurrence, "left_anti")
    covered = steady.groupBy("doc_id", "item_id", "reading").agg(F.countDistinct("window").alias("met")).join(sizes, ["item_id", "reading"])
    covered = covered.filter(F.col("met") * 100 >= F.col("windows") * percent)
    return covered.groupBy("doc_id", "item_id").agg(F.max(F.col("met") / F.col("windows")).alias("coverage"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that hold no benchmark item; rows with a null doc_id stay."""
    leaked = contaminated_documents(docs, benchmark, **settings).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the benchmark items it holds and whether it can be kept."""
    docs = documents(spark, data_dir)
    found = contaminated_documents(docs, read_table(spark, data_dir, "benchmark"))
    items = found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("coverage").alias("coverage"))
    return docs.select("doc_id").join(items, "doc_id", "left").select("doc_id", "item_ids", F.coalesce("coverage", F.lit(0.0)).alias("coverage"), F.col("item_ids").isNull().alias("kept"))
