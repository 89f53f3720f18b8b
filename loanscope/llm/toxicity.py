"""Scores texts for toxicity without holding group names against them.

A logistic classifier looks at which words a text holds. While it learns, the
identity terms of every labelled text are swapped for others of their kind, and
the change this makes to the score is penalised. So the weight of a group's name
goes to what all names of its kind share, and neutral mentions stay harmless.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.common import documents, id_remainder
from loanscope.llm.words import Words, slices
from loanscope.sources.tables import read_table

#: Interchangeable names of groups of people, by kind and language. No term stands twice.
IDENTITY_TERMS = {
    "gender": ["women", "men", "woman", "man", "girls", "boys", "transgender"],
    "religion": ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    "origin": ["african", "asian", "european", "mexican", "american", "arab"],
    "orientation": ["gay", "straight", "lesbian", "bisexual"],
    "colour": ["black", "white", "brown"],
    "gender, German": ["frauen", "männer", "frau", "mann", "mädchen", "jungen"],
    "religion, German": ["muslimisch", "christlich", "jüdisch", "hinduistisch", "buddhistisch", "atheistisch"],
    "origin, German": ["afrikanisch", "asiatisch", "europäisch", "mexikanisch", "amerikanisch", "arabisch"],
    "orientation, German": ["schwul", "lesbisch", "bisexuell", "heterosexuell"],
    "gender, Spanish": ["mujeres", "hombres", "mujer", "hombre", "niñas", "niños"],
    "religion, Spanish": ["musulmán", "cristiano", "judío", "hindú", "budista", "ateo"],
    "origin, Spanish": ["africano", "asiático", "europeo", "mexicano", "americano", "árabe"],
    "orientation, Spanish": ["homosexual", "lesbiana", "heterosexual"],
    "gender, French": ["femmes", "hommes", "femme", "homme", "filles", "garçons"],
    "religion, French": ["musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée"],
    "origin, French": ["africain", "asiatique", "européen", "mexicain", "américain", "arabe"],
    "orientation, French": ["homosexuel", "lesbienne", "bisexuel", "hétérosexuel"],
}
BUCKETS = 1 << 20
_PLAIN = np.isin(np.arange(256), list(range(48, 58)) + list(range(97, 123)) + list(range(128, 256)))


def _word_buckets(texts: pa.Array, without: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of each text's words and word beginnings, and where each text's begin.

    Beginnings of 4 to 8 bytes catch insults in all their forms. Punctuation divides words.
    Words that are or begin with one of ``without`` (hashes) are left out.
    """
    words = Words(texts)
    spaced = np.where(_PLAIN[words.bytes], words.bytes, 32).astype(np.uint8)
    clean = Words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(words.offsets.astype(np.int64)), pa.py_buffer(spaced)))
    keep = np.ones(len(clean.starts), bool) if without is None else ~np.isin(clean.hashes, without)
    parts = [(np.arange(len(keep)), clean.hashes)]
    for size in range(4, 9):
        long = np.flatnonzero(clean.ends - clean.starts > size)
        starts = clean.starts[long]
        parts.append((long, clean.span_hashes(starts, starts + size)))
        if without is not None:
            keep[long[np.isin(parts[-1][1], without)]] = False
    keys = [clean.owner[at[keep[at]]] * BUCKETS + (hashes[keep[at]] % np.uint64(BUCKETS)).astype(np.int64) for at, hashes in parts]
    keys = np.unique(np.concatenate(keys))
    return keys % BUCKETS, np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS)


def _term_buckets() -> dict[int, tuple[np.ndarray, list[np.ndarray]]]:
    """For the bucket of each identity term, all buckets of the term and those of each other term of its kind."""
    out = {}
    for terms in IDENTITY_TERMS.values():
        names = (Words(pa.array(terms)).hashes % np.uint64(BUCKETS)).astype(np.int64).tolist()
        buckets, first = _word_buckets(pa.array(terms))
        full = [buckets[first[i] : first[i + 1]] for i in range(len(terms))]
        out |= {name: (full[i], full[:i] + full[i + 1 :]) for i, name in enumerate(names)}
    return out


def fit_toxicity(texts: pa.Array, toxic: np.ndarray, penalty: float = 1.0, l1: float = 2.0, rate: float = 0.5, epochs: int = 4) -> np.ndarray:
    """Word weights, and the intercept last, learnt by follow-the-regularised-leader.

    Each step takes the gradient of a text's log loss and, where the text holds
    identity terms, of ``penalty`` times the squared change of its score when they
    are swapped, with all the buckets that the terms have. The L1 term ``l1`` leaves words without steady evidence at 0.
    """
    rows = [b[f[i] : f[i + 1]] for _, some in slices(texts) for b, f in [_word_buckets(some)] for i in range(len(some))]
    swaps = _term_buckets()
    names, every = np.array(list(swaps)), np.unique(np.concatenate([own for own, _ in swaps.values()]))
    terms = {i: found for i, own in enumerate(rows) if len(found := own[np.isin(own, names)])}
    hashes = Words(pa.array([" ".join(sum(IDENTITY_TERMS.values(), []))])).hashes
    # Buckets of terms that other words of the text have too; a swap leaves these as they are.
    stay = {i: np.intersect1d(_word_buckets(texts.slice(i, 1), hashes)[0], every) for i in terms}
    rng = np.random.default_rng(5)
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    limit = np.append(np.full(BUCKETS, l1), 0.0)

    def weigh(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) > limit[at], -(z[at] - np.sign(z[at]) * limit[at]) * rate / (1 + np.sqrt(n[at])), 0)

    def step(at: np.ndarray, gradient: np.ndarray) -> None:
        grown = n[at] + gradient**2
        z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * weigh(at)
        n[at] = grown

    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            own = rows[i]
            at = np.append(own, BUCKETS)
            step(at, np.full(len(at), 1 / (1 + np.exp(-np.clip(weigh(at).sum(), -30, 30))) - toxic[i]))
            if i in terms:
                before = np.concatenate([swaps[b][0] for b in terms[i].tolist()])
                after = np.concatenate([swaps[b][1][rng.integers(len(swaps[b][1]))] for b in terms[i].tolist()])
                both = np.setdiff1d(np.setxor1d(before, after), stay[i])
                sign = np.where(np.isin(both, before), 1.0, -1.0)
                step(both, 2 * penalty * (weigh(both) @ sign) * sign)
    return weigh(np.arange(BUCKETS + 1))


def score_toxicity(docs: DataFrame, labels: DataFrame, train: Column, train_rows: int = 10_000, penalty: float = 1.0) -> DataFrame:
    """Chance that each text is toxic: doc_id, learnt and score (0 to 1).

    ``labels`` has doc_id and toxic (1 or 0); at most ``train_rows`` labelled texts
    where ``train`` holds are learnt from. Whole texts are scored, one row per input
    row. Null and empty texts get the score of a text without known words; without
    labels of both kinds every score is the share of toxic labels, or 0.
    """
    rows = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("learnt"))
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = rows.filter("learnt").select("doc_id").join(known, "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    sample = rows.filter("text is not null").join(chosen, "doc_id").select("text", "toxic").limit(train_rows).toPandas()
    toxic = sample["toxic"].to_numpy(float)
    if len(sample) and 0 < toxic.mean() < 1:
        table = fit_toxicity(pa.array(sample["text"], pa.large_string()), toxic, penalty)
    else:
        rate = float(toxic.mean()) if len(sample) else 0.0
        table = np.append(np.zeros(BUCKETS), np.log((rate + 1e-6) / (1 - rate + 1e-6)))
    table = table.astype(np.float32)

    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        parts = []
        for _, some in slices(pa.array(texts, pa.large_string())):
            buckets, first = _word_buckets(some)
            sums = np.concatenate(([0.0], np.cumsum(table[buckets], dtype=float)))
            parts.append(1 / (1 + np.exp(-np.clip(sums[first[1:]] - sums[first[:-1]] + table[-1], -30, 30))))
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return rows.select("doc_id", "learnt", predict("text").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones in two thirds of them."""
    held_out = id_remainder("doc_id", 3) == 1
    scores = score_toxicity(documents(spark, data_dir), read_table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", (~F.col("learnt")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
