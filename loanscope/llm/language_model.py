"""Scores texts with a hierarchical Pitman-Yor language model over words.

The next word is drawn from the restaurant of the two words before it. That
restaurant's parent is the one of the last word alone, whose parent is the root
over the training vocabulary plus one unknown word. A restaurant's customers are
the tables of its children. Tables are seated by Gibbs sweeps, each of which
reseats the customers of every dish given all other counts, and what the sweeps
predict is averaged.

All restaurants whose context ends in the same word are seated together, in one
of many groups. Each group of texts sends its distinct word triples there once
and gets their probabilities back in the same order, so answers need no keys.
While a group seats its tables it sees only its own part of the root, as in
distributed Gibbs sampling; the root itself is then seated from the tables of all
groups. A word so frequent that it would outgrow a group has several restaurants,
dealt by the word before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.common import chunked, documents, id_remainder, stored
from loanscope.llm.words import Words, mix, per_text_sum, slices

END, START = 1, 2  # hashes that stand for the end of a text and for what is before it
CHUNK_BYTES = 12_000_000
HALF = np.uint64(32)
OWN, SENT = -2, -1  # instead of a chunk: a part's words with their counts, and what it sends to the root of another part
STEPS = 512  # to which a natural logarithm is rounded on its way back to the texts

GRAMS = "chunk int, part int, words binary, counts binary, pairs binary, befores binary, triples binary, nexts binary, seen binary"
SEATED = "chunk int, part int, words binary, counts binary, own binary, rest binary"
ROOT = "chunk int, part int, counts binary, mass binary, tokens long, types long, customers double, tables double"


def _sequence(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts with their ends: word hashes, hashes two words before, first token of each text."""
    n, texts = len(words.starts), np.arange(words.n_texts)
    first = np.append(words.first[:-1] + texts, n + words.n_texts)
    hashes = np.full(n + words.n_texts, END, np.uint64)
    hashes[np.arange(n) + words.owner] = words.hashes
    two = np.full_like(hashes, START)
    two[2:] = hashes[:-2]
    two[first[:-1]] = START
    two[np.minimum(first[:-1] + 1, first[1:] - 1)] = START
    return hashes, two, first


class Grams:
    """Distinct word triples of a group of texts, ordered by part, last word before, word before that, next word.

    ``words`` are the hashes of all words and contexts, ``word`` the place there of
    each token. ``pairs`` and ``triples`` are sorted numbers whose upper halves are
    places in ``words`` and ``pairs``; ``triple`` is each token's place in the latter.
    """

    def __init__(self, texts: pa.ChunkedArray, parts: int, frequent: dict[int, int]):
        found = [_sequence(Words(some)) for _, some in slices(texts)]
        hashes, two = (np.concatenate([x[k] for x in found]) for k in (0, 1))
        self.first = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(x[2]) for x in found]))))
        n, starts = len(hashes), self.first[:-1]
        shared = np.array(sorted(frequent), np.uint64)
        before = np.append(np.uint64(START), hashes[:-1])
        before[starts] = START
        often = np.flatnonzero(np.isin(before, shared)) if len(shared) else np.zeros(0, np.int64)
        ways = np.array([frequent[int(x)] for x in shared], np.uint64)[np.searchsorted(shared, before[often])] if len(often) else np.ones(0, np.uint64)
        split = mix(before[often] + np.uint64(1) + mix(two[often]) % ways)
        del before
        words, place = np.unique(np.concatenate((hashes, [np.uint64(START)], np.unique(split))), return_inverse=True)
        part = (words >> HALF) % np.uint64(parts)
        order = np.lexsort((words, part))
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        self.words, self.part, self.word = words[order], part[order].astype(np.int64), rank[place[:n]]
        context = np.append(0, self.word[:-1])
        context[starts] = rank[place[n]]
        context[often] = rank[np.searchsorted(words, split)]
        self.pairs, pair = np.unique((context.astype(np.uint64) << HALF) | (two >> HALF), return_inverse=True)
        del context, two, place
        self.triples, self.triple = np.unique((pair.astype(np.uint64) << HALF) | (hashes >> HALF), return_inverse=True)

    def rows(self, chunk: int, parts: int, learn: np.ndarray) -> pa.Table:
        """One row for each part, with the counts of the tokens where ``learn`` holds."""
        counts = np.bincount(self.word[learn], minlength=len(self.words)).astype(np.int32)
        seen = np.bincount(self.triple[learn], minlength=len(self.triples)).astype(np.int32)
        pairs = np.bincount((self.pairs >> HALF).astype(np.int64), minlength=len(self.words)).astype(np.int32)
        triples = np.bincount((self.triples >> HALF).astype(np.int64), minlength=len(self.pairs)).astype(np.int32)
        a = np.searchsorted(self.part, np.arange(parts + 1))
        b = np.append(0, np.cumsum(pairs))[a]
        c = np.append(0, np.cumsum(triples))[b]
        cuts = [(self.words, a), (counts, a), (pairs, a), (self.pairs.astype(np.uint32), b), (triples, b), (self.triples.astype(np.uint32), c), (seen, c)]
        some = np.flatnonzero(np.diff(a))
        columns = [pa.array([_packed(values[at[i] : at[i + 1]]) for i in some], pa.binary()) for values, at in cuts]
        return pa.table([pa.array(np.full(len(some), chunk, np.int32)), pa.array(some.astype(np.int32)), *columns], ["chunk", "part", "words", "counts", "pairs", "befores", "triples", "nexts", "seen"])


def _bundled(rows: DataFrame) -> DataFrame:
    """Rows of one chunk that stand in one batch, as a compressed Arrow stream: chunk, rows.

    Texts compressed together take less room in a shuffle than rows of their own.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = batch["chunk"].to_numpy()
            order = np.argsort(chunk, kind="stable")
            for some in np.split(order, np.flatnonzero(np.diff(chunk[order])) + 1) if len(order) else ():
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(batch.take(pa.array(some)))
                yield pa.RecordBatch.from_arrays([pa.array(chunk[some[:1]]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["chunk", "rows"])
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(bundle, "chunk int, rows binary")


def _unbundled(table: pa.Table) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(x.as_buffer()).read_all() for x in table["rows"]])


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes: the low bytes of all come first, the high ones, much alike, last."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), "zstd", asbytes=True)


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The packed numbers of all rows of a column, and where each row's begin."""
    width = np.dtype(kind).itemsize
    planes = [np.frombuffer(pa.input_stream(x.as_buffer(), compression="zstd").read(), np.uint8).reshape(width, -1) for x in column]
    rows = [np.ascontiguousarray(x.T).view(kind).ravel() for x in planes]
    joined = np.concatenate([np.zeros(0, kind), *rows])
    del planes
    pa.default_memory_pool().release_unused()
    return joined, np.append(0, np.cumsum([len(x) for x in rows], dtype=np.int64))


def _coded(share: np.ndarray) -> np.ndarray:
    """Shares from 0 to 1 as two bytes each, exact to a tenth of a percent; 65535 is 0."""
    return np.minimum(np.rint(-STEPS * np.log(np.maximum(share, 1e-300))), 65535).astype(np.uint16)


def _decoded(code: np.ndarray) -> np.ndarray:
    return np.where(code == 65535, 0, np.exp(code / -STEPS))


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Sample how many tables the customers of each dish take.

    ``opening`` is the weight of a new table for the dish. The first customer
    always opens one. Customers are seated in blocks of an eighth of those
    already there, so the work grows with the logarithm of the count.
    """
    tables = (customers > 0).astype(np.int64)
    active = np.flatnonzero(customers > 1)
    seated = np.ones(len(active), np.int64)
    while len(active):
        block = np.minimum(np.maximum(seated // 8, 1), customers[active] - seated)
        weight = opening[active]
        tables[active] += rng.binomial(block, weight / (seated - discount * tables[active] + weight))
        tables[active] = np.minimum(tables[active], customers[active])
        seated = seated + block
        left = seated < customers[active]
        active, seated = active[left], seated[left]
    return tables


def seat_contexts(
    counts: np.ndarray, pair: np.ndarray, last: np.ndarray, word: np.ndarray, discount: float, strength: float, burn_in: int, sweeps: int, seed: int = 7
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seat the restaurants of word pairs and of single words.

    Each distinct triple has its count, the number of its pair of words before and
    of its next word; ``last`` has the number of each pair's last word. Returns for
    each triple the probability that doesn't come from the root, for each pair the
    share that the root's distribution gets, and for each next word the customers
    that it sends to the root, all averaged over the sweeps after ``burn_in``.
    """
    rng = np.random.default_rng(seed)
    dishes, dish = np.unique((last[pair].astype(np.uint64) << HALF) | word.astype(np.uint64), return_inverse=True)
    context, served = (dishes >> HALF).astype(np.int64), (dishes & np.uint64(2**32 - 1)).astype(np.int64)
    n_pairs, n_last, n_words = len(last), int(last.max(initial=-1)) + 1, int(word.max(initial=-1)) + 1
    guests = np.bincount(pair, counts, n_pairs)
    own, rest, sent = np.zeros(len(counts)), np.zeros(n_pairs), np.zeros(n_words)

    tables = np.minimum(counts, 1)
    customers = np.bincount(dish, tables, len(dishes)).astype(np.int64)
    taken = np.minimum(customers, 1)
    for sweep in range(burn_in + sweeps):
        root = np.bincount(served, taken, n_words)
        known = np.count_nonzero(root)
        root = (root - discount * (root > 0) + (strength + discount * known) / (n_words + 1)) / (strength + root.sum())
        opening = strength + discount * np.bincount(context, taken, n_last)
        size = strength + np.bincount(context, customers, n_last)
        middle = (customers - discount * taken + opening[context] * root[served]) / size[context]
        fresh = strength + discount * np.bincount(pair, tables, n_pairs)
        tables = seat(counts, fresh[pair] * middle[dish], discount, rng)
        customers = np.bincount(dish, tables, len(dishes)).astype(np.int64)
        taken = seat(customers, opening[context] * root[served], discount, rng)
        if sweep >= burn_in:
            size = strength + np.bincount(context, customers, n_last)
            passed = (strength + discount * np.bincount(pair, tables, n_pairs)) / (strength + guests)
            own += ((counts - discount * tables) / (strength + guests)[pair] + passed[pair] * ((customers - discount * taken) / size[context])[dish]) / sweeps
            rest += passed * ((strength + discount * np.bincount(context, taken, n_last)) / size)[last] / sweeps
            sent += np.bincount(served, taken, n_words) / sweeps
    return own, rest, sent


def _frequent(docs: DataFrame, parts: int, chunk_bytes: int) -> dict[int, int]:
    """Words that would fill about half a part, with the number of restaurants each gets."""
    if parts == 1:
        return {}
    most = max(1, chunk_bytes // 12)  # about half the words of a group of texts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, some in slices(batch["text"], 2_000_000):
                words = Words(some)
                least = len(words.bytes) / (24 * parts)
                cell = (words.hashes >> np.uint64(44)).astype(np.int64)
                often = np.bincount(cell, minlength=2**20) > least
                found, n = np.unique(words.hashes[often[cell]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found[n > least].view(np.int64)), pa.array(n[n > least])], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"] % 2**64: -(-r["n"] // most) for r in counts.filter(F.col("n") > most).collect()}  # fewer than two for each part


def pitman_yor_scores(
    docs: DataFrame,
    train: Column,
    discount: float = 0.5,
    strength: float = 1.0,
    burn_in: int = 3,
    sweeps: int = 5,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Log10 probability of every text under a model learnt from the rows where ``train`` holds.

    Takes doc_id and text; a null text is empty and scores its end alone. Each
    row gets a result, repeated rows too, and other columns are ignored. Returns
    doc_id, learnt (``train`` as boolean), n_tokens, n_known, train_tokens,
    base_score (add-one unigram), score and perplexity. With no training rows
    the unknown word is the only one, so every text scores 0.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    parts = max(1, -(-int(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // chunk_bytes))
    rows, frequent = _bundled(chunked(texts, chunk_bytes)), _frequent(texts, parts, chunk_bytes)

    def count(table: pa.Table) -> pa.Table:
        table = _unbundled(table)
        grams = Grams(table["text"], parts, frequent)
        learn = np.repeat(table["train"].to_numpy(), np.diff(grams.first))
        return grams.rows(table["chunk"][0].as_py(), parts, learn)

    def contexts(table: pa.Table) -> pa.Table:
        words, at = _joined(table["words"], np.uint64)
        words, word = np.unique(words, return_inverse=True)
        own_words = _packed((words >> HALF).astype(np.uint32)), _packed(np.bincount(word, _joined(table["counts"], np.int32)[0], len(words)).astype(np.int64))
        places = [_packed(np.diff(word[a:b], prepend=0).astype(np.uint32)) for a, b in zip(at, at[1:])]  # they rise, so steps are small
        word = word.astype(np.uint64)
        befores, pair_rows = _joined(table["befores"], np.uint32)
        distinct, pair = np.unique((np.repeat(word, _joined(table["pairs"], np.int32)[0]) << HALF) | befores, return_inverse=True)
        last, pair = (distinct >> HALF).astype(np.int64), pair.astype(np.uint32)
        del words, word, befores
        nexts, triple_rows = _joined(table["nexts"], np.uint32)
        distinct, triple = np.unique((np.repeat(pair, _joined(table["triples"], np.int32)[0]).astype(np.uint64) << HALF) | nexts, return_inverse=True)
        triple = triple.astype(np.uint32)
        del nexts
        codes, served = np.unique(distinct.astype(np.uint32), return_inverse=True)
        counts = np.bincount(triple, _joined(table["seen"], np.int32)[0], len(distinct)).astype(np.int64)
        distinct = (distinct >> HALF).astype(np.int64)
        own, rest, sent = seat_contexts(counts, distinct, last, served, discount, strength, burn_in, sweeps)
        own, rest = _coded(own)[triple], _coded(rest)[pair]
        del distinct, last, triple, pair
        more = np.bincount(served, counts, len(codes)) - sent  # tokens that found a table on their way to the root
        codes, more = codes[more > 0], more[more > 0].astype(np.float32)
        to = codes % parts
        order = np.argsort(to, kind="stable")
        ends = np.searchsorted(to[order], np.arange(parts + 1))
        some = np.flatnonzero(np.diff(ends))
        held = [order[ends[i] : ends[i + 1]] for i in some]
        none = [None] * (len(some) + 1)
        answers = [[_packed(x[a:b]) for a, b in zip(at, at[1:])] for x, at in ((own, triple_rows), (rest, pair_rows))]
        return pa.table(
            {
                "chunk": pa.array(table["chunk"].to_pylist() + [OWN] + [SENT] * len(some), pa.int32()),
                "part": pa.array(table["part"].to_pylist() + [table["part"][0].as_py()] + some.tolist(), pa.int32()),
                "words": pa.array(places + [own_words[0]] + [_packed(codes[x]) for x in held], pa.binary()),
                "counts": pa.array([None] * len(places) + [own_words[1]] + [_packed(more[x]) for x in held], pa.binary()),
                "own": pa.array(answers[0] + none, pa.binary()),
                "rest": pa.array(answers[1] + none, pa.binary()),
            }
        )

    def root(table: pa.Table) -> pa.Table:
        own, sent, asked = (table.filter(x) for x in (pc.equal(table["chunk"], OWN), pc.equal(table["chunk"], SENT), pc.greater_equal(table["chunk"], 0)))
        words, counts = _joined(own["words"], np.uint32)[0], _joined(own["counts"], np.int64)[0]
        codes, code = np.unique(_joined(sent["words"], np.uint32)[0], return_inverse=True)
        less = np.append(np.bincount(code, _joined(sent["counts"], np.float32)[0], len(codes)), 0)
        slot = np.searchsorted(codes, words)
        slot[~np.isin(words, codes)] = len(codes)
        customers = np.maximum(np.rint(counts - less[slot]).astype(np.int64), np.minimum(counts, 1))
        rng = np.random.default_rng(7)
        tables = np.mean([seat(customers, np.full(len(customers), discount), discount, rng) for _ in range(sweeps)], axis=0)
        mass = (customers - discount * tables).astype(np.float32)
        steps, at = _joined(asked["words"], np.uint32)
        places = [np.cumsum(steps[a:b], dtype=np.int64) for a, b in zip(at, at[1:])]
        totals = [counts.sum(), np.count_nonzero(counts), float(customers.sum()), float(tables.sum())]
        return pa.table(
            [
                asked["chunk"],
                asked["part"],
                *(pa.array([_packed(x[place]) for place in places], pa.binary()) for x in (counts, mass)),
                *(pa.array([x if i == 0 else type(x)(0) for i in range(len(asked))]) for x in totals),
            ],
            ["chunk", "part", "counts", "mass", "tokens", "types", "customers", "tables"],
        )

    seated = stored(rows.groupBy("chunk").applyInArrow(count, GRAMS).groupBy("part").applyInArrow(contexts, SEATED), "language-model-contexts", free_shuffles=True)
    words = stored(seated.select("chunk", "part", "words", "counts").groupBy("part").applyInArrow(root, ROOT), "language-model-words", free_shuffles=True)
    totals = words.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "types", "customers", "tables"))).first()
    tokens, types, customers, tables = totals
    unseen = (strength + discount * tables) / (types + 1)

    def score(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        table = _unbundled(table)
        grams = Grams(table["text"], parts, frequent)
        known = known.sort_by("part")
        own, rest, counts, mass = (_joined(known[c].drop_null(), kind)[0] for c, kind in (("own", np.uint16), ("rest", np.uint16), ("counts", np.int64), ("mass", np.float32)))
        pair = (grams.triples >> HALF).astype(np.int64)
        root = (mass + unseen) / (strength + customers)
        chance = np.log10(_decoded(own)[grams.triple] + _decoded(rest)[pair[grams.triple]] * root[grams.word])
        base = np.log10((counts + 1) / (tokens + types + 1))[grams.word]
        n, full = np.diff(grams.first), per_text_sum(chance, grams.first)
        values = [n, per_text_sum((counts > 0)[grams.word].astype(np.int64), grams.first), np.full(len(n), tokens), per_text_sum(base, grams.first), full, 10.0 ** (-full / n)]
        return pa.table({"doc_id": table["doc_id"], "learnt": table["train"]} | {name: pa.array(x, kind) for (name, kind), x in zip(result, values)})

    result = [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()), ("perplexity", pa.float64())]
    known = seated.filter("chunk >= 0").select("chunk", "part", "own", "rest").unionByName(words.select("chunk", "part", "counts", "mass"), allowMissingColumns=True)
    kind = dict(docs.select("doc_id").dtypes)["doc_id"]
    schema = f"doc_id {kind}, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
    return rows.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(score, schema)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents with a model learnt from six sevenths of them, so the rest judge it."""
    held_out = id_remainder("doc_id", 7) == 2
    scores = pitman_yor_scores(documents(spark, data_dir), ~held_out)
    return scores.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
