"""Collocations against a plain count of all phrases. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from loanscope.llm.collocations import mine_collocations


def plain(rows, least, top):
    """All phrases counted one by one."""
    found, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    phrases = {p: n for p, n in found.items() if len(p) > 2 and n >= least}
    covered = Counter()
    for (lang, *words), a in phrases.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                key = (lang, *words[i : i + k])
                covered[key] = max(covered[key], a)
    out = {}
    for p, a in phrases.items():
        if covered[p] < a:
            lang, words = p[0], p[1:]
            cuts = [(1000 * a * total[lang] // (found[lang, *words[:k]] * found[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), found[lang, *words[:k]], found[lang, *words[k:]], total[lang], score))
    return {(lang, i, x[2].decode(), -x[1], *x[3:]) for lang, all_ in out.items() for i, x in enumerate(sorted(all_)[:top], 1)}


@pytest.mark.parametrize("least,top", [(3, 15), (8, 2000)])
def test_equals_a_plain_count(spark, least, top):
    rng = random.Random(least)
    words = ["New", "york", "the", "of", "a", "ñu", "漢", "end", "😀", "don't", "x y"] + [f"w{i}" for i in range(60)]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words[:11] if rng.random() < 0.6 else words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", ""]) for _ in range(rng.randint(0, 40)))
        rows.append((text, rng.choice(["en", "en", "es", None, "und"])))
    rows += [("New York City Hall", "en")] * 12 + [(None, "en"), ("", None), (" \n. ", "fr"), ("same same same same same same same", "en")]
    result = mine_collocations(spark.createDataFrame(rows, "text string, lang string").repartition(5), least, top)
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in result.collect()} == plain(rows, least, top)


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string, words int")).count() == 0
