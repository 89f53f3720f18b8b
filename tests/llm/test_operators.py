"""Operators on small corpora that the tests build, against brute force or held-out truth. All texts are made up."""

import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanscope.llm import contamination, language_id, language_model, near_duplicates, packing, personal_data, quality_model, quality_rules, sharding, toxicity
from loanscope.llm.words import kept_for_stage, slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def vocabulary(seed, size=300):
    rng = random.Random(seed)
    return ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(size)]


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, ties, repeated rows, and extra columns with names the operators use inside."""
    long = prose(random.Random(1), vocabulary(1), 60_000)
    rows = [
        (1, "one two three four five six seven", "en", "a", 3),
        (1, "one two three four five six seven", "en", "a", 3),
        (2, None, None, None, None),
        (3, "", "en", "a", 0),
        (4, " \n\t ", "en", None, 4),
        (5, long, "en", "a", len(long)),
        (6, long, "en", "b", len(long)),
        (None, "no id here", "en", "b", 10),
        (7, "ñandú́ 漢字 😀 \x00   end", "es", "b", 20),
        (8, "<|endoftext|> 4111 1111 1111 1111", None, "b", 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumns({c: F.lit("clash") for c in ("chunk", "part", "node", "kept", "score", "quality", "length", "shard", "train", "label", "host", "path", "position")})


@pytest.fixture(scope="module")
def operators(spark):
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 1), (5, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, "one two three four five six seven"), (2, None), (None, "x")], "item_id long, text string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    everything = F.lit(True)
    return {
        "language_model": lambda d: language_model.pitman_yor_scores(d, everything),
        "quality_model": lambda d: quality_model.rate_quality(d, labels, F.col("source"), F.col("lang")),
        "packing": lambda d: packing.pack_documents(d, tokenizer, capacity=1_000_000),
        "quality_rules": lambda d: quality_rules.filter_by_rules(d),
        "near_duplicates": lambda d: near_duplicates.near_duplicate_groups(d),
        "language_id": lambda d: language_id.identify_languages(d, everything),
        "sharding": lambda d: sharding.kd_tree_shards(d, ["n_chars", "lang"], 3),
        "personal_data": lambda d: personal_data.find_personal_data(d, personal_data.learn_tagger(d)),
        "toxicity": lambda d: toxicity.score_toxicity(d, labels, everything),
        "good_documents": lambda d: quality_model.good_documents(d, labels, F.col("source"), F.col("lang"), least=0.0),
        "masked": lambda d: personal_data.mask_personal_data(d, personal_data.learn_tagger(d)),
        "deduplicated": lambda d: near_duplicates.deduplicate(d),
        "clean": lambda d: contamination.decontaminate(d, benchmark),
    }


NAMES = [
    "language_model", "quality_model", "packing", "quality_rules", "near_duplicates", "language_id", "sharding", "personal_data", "toxicity",
    "good_documents", "masked", "deduplicated", "clean",
]
GONE = {"deduplicated": 1, "clean": 2}


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows_and_empty_tables(operators, odd, name):
    result = operators[name](odd)
    assert result.count() == odd.count() - GONE.get(name, 0)
    assert not [r for r in result.collect() if any(isinstance(v, float) and np.isnan(v) for v in r)]
    if name in ("good_documents", "masked", "deduplicated", "clean"):
        assert result.columns == odd.columns
    assert operators[name](odd.limit(0)).count() == 0


def chained(texts, n):
    """Texts in which each word has four that may follow it; all words end alike, so only whole words tell what comes next."""
    rng, words = random.Random(2), sorted({w + "ak" for w in vocabulary(3)})
    follow, rows = {w: rng.sample(words, 4) for w in words}, []
    for i in range(texts):
        text = [rng.choice(words)]
        while len(text) < n:
            text.append(rng.choice(follow[text[-1]]))
        rows.append((i, " ".join(text)))
    return rows


def test_language_model_against_counts_and_context(spark):
    rows = chained(300, 60)
    found = language_model.pitman_yor_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 60).collect()
    counts = {}
    for i, text in rows:
        for token in [*WORD.findall(text), None] if i >= 60 else []:
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    texts = dict(rows)
    for r in found:
        tokens = [*WORD.findall(texts[r.doc_id]), None]
        base = sum(np.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert r.base_score == pytest.approx(base)
    held = [r for r in found if not r.learnt]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 10 * len(held)


def test_class_probabilities_sum_to_one():
    """The probabilities of all next words, after each pair of words."""
    counts = np.random.default_rng(1).poisson(0.5, (8, 8, 8))
    pairs, words = np.arange(64), np.arange(8)
    own, rest, sent = language_model.seat_contexts(counts.ravel(), np.repeat(pairs, 8), pairs % 8, np.tile(words, 64), 0.5, 1.0, 2, 3)
    p = own.reshape(8, 8, 8) + rest.reshape(8, 8, 1) * (words + 1) / 36
    assert np.allclose(p.sum(-1), 1) and (p > 0).all()
    assert ((counts > 0).any(0).sum(0) <= sent).all() and (sent <= counts.sum((0, 1))).all()


def test_language_model_tells_word_order(spark):
    """A passage scores far above its own words in another order, also with many parts and a very frequent word."""
    rng, rows = random.Random(4), [(i, text.replace(" ", " the ", 9)) for i, text in chained(300, 60)]
    for i, text in rows[:30]:
        rows.append((1000 + i, " ".join(rng.sample(text.split(), len(text.split())))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learn = F.col("doc_id").between(30, 999)
    whole, parted = ({r.doc_id: r for r in language_model.pitman_yor_scores(docs, learn, chunk_bytes=size).collect()} for size in (10**7, 12_000))
    for found in (whole, parted):
        assert all(found[i].score > found[1000 + i].score + 20 for i in range(30))
    for i, r in whole.items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (parted[i].n_tokens, parted[i].n_known, parted[i].train_tokens)
        assert r.base_score == pytest.approx(parted[i].base_score)
        assert r.score == pytest.approx(parted[i].score, rel=0.1)


def brute_groups(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}
    root = {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.combinations(texts, 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    return root


def test_language_model_stores_words_in_few_bytes(spark):
    docs = spark.createDataFrame([(i, " ".join(f"word{k}" for k in range(i * 1000, i * 1000 + 2000))) for i in range(20)], "doc_id long, text string")
    scores = language_model.pitman_yor_scores(docs, F.lit(True), chunk_bytes=100_000)
    [contexts] = {name.rsplit("/", 1)[0] for name in scores.inputFiles() if "language-model-contexts" in name}
    asked = spark.read.parquet(contexts).filter("chunk >= 0").agg(F.sum(F.octet_length("words"))).first()[0]
    assert asked < 3 * 21_000  # their hashes have eight bytes each


def test_bundled_rows_come_back_whole(spark):
    rows = [(i % 3, i, None if i == 4 else f"text {i}") for i in range(10)]
    bundles = language_model._bundled(spark.createDataFrame(rows, "chunk int, doc_id long, text string")).toArrow()
    assert sorted(language_model._unbundled(bundles).to_pylist(), key=lambda r: r["doc_id"]) == [{"chunk": c, "doc_id": i, "text": t} for c, i, t in rows]


def test_near_duplicates_against_all_pairs(spark):
    rng, words, texts = random.Random(5), vocabulary(6), {}
    for family in range(6):
        original = prose(rng, words, 120).split()
        for _ in range(15):
            copy = list(original)
            for _ in range(rng.randint(0, 7)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts[len(texts)] = " ".join(copy)
    texts |= {200: "short text", 201: "Short TEXT", 202: "", 203: None}
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), shingle=4).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_groups(texts, 4, 80)


def test_pair_is_compared_though_an_earlier_band_agrees_in_low_bytes_only(spark):
    signature = bytearray(range(4))  # low bytes agree everywhere, the first band's full minima do not
    rows = [(1, 50, node, node, 9, signature, [10 + node, 50]) for node in (1, 2)]
    members = spark.createDataFrame(rows, "band int, value long, node long, root long, size long, signature binary, bands array<long>")
    assert sorted((r.node, r.partners) for r in near_duplicates._likely_partners(members, 80).collect()) == [(1, [2]), (2, [])]


def test_links_of_a_large_group_are_fewer_than_its_members(spark):
    rng, words = random.Random(9), vocabulary(9)
    original = prose(rng, words, 100).split()
    texts = {}
    for i in range(120):
        copy = list(original)
        for at in rng.sample(range(100), rng.choice([0, 1, 2, 12])):
            copy[at] = rng.choice(words)
        texts[i] = " ".join(copy)
    signature, bands = bytearray(50), [7] * 50  # all alike, so every pair is likely
    members = spark.createDataFrame([(0, 7, i, i, 97, signature, bands) for i in texts], "band int, value long, node long, root long, size long, signature binary, bands array<long>")
    partners = near_duplicates._likely_partners(members, 80, block=40)
    links = near_duplicates._joining_links(partners.join(spark.createDataFrame(list(texts.items()), "node long, text string"), "node"), 4, 80)
    per_group = partners.groupBy("band", "value", "low", "high").count().agg(F.sum("count")).first()[0]
    assert links.count() < per_group
    roots = {r.node: r.root for r in near_duplicates.components(links).collect()}
    assert {i: roots.get(i, i) for i in texts} == brute_groups(texts, 4, 80)


def test_shingles_of_many_texts_take_little_memory():
    texts = pa.array([prose(random.Random(i), vocabulary(i), 300) for i in range(1500)])
    tracemalloc.start()
    for _, some in slices(texts):
        near_duplicates.shingle_sets(some, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15e6


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)]
    roots = near_duplicates.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in roots} == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 160)}}


def test_packing_plan_places_everything_without_gaps_or_overlaps():
    rng = random.Random(7)
    for capacity in (10, 50, 100):
        for _ in range(60):
            counts = {rng.randint(1, capacity): rng.randint(1, 9) for _ in range(rng.randint(1, 15))}
            steps, used = packing.plan_packing(counts, capacity)
            bins, placed = {}, {}
            for length, n, first, offset in steps:
                placed[length] = placed.get(length, 0) + n
                for k in range(first, first + n):
                    bins.setdefault(k, []).append((offset, length))
            assert placed == counts and sorted(bins) == list(range(used))
            for members in bins.values():
                members.sort()
                assert [o for o, _ in members] == [0, *itertools.accumulate(x for _, x in members)][:-1]
                assert sum(x for _, x in members) <= capacity
            assert used <= 1.25 * -(-sum(k * v for k, v in counts.items()) // capacity) + 1 or max(counts) > capacity / 3


def least_bins(sizes, capacity):
    """Optimal number of bins by full search."""
    best = [len(sizes)]

    def place(i, free):
        if len(free) >= best[0]:
            return
        if i == len(sizes):
            best[0] = len(free)
            return
        for k in {f: k for k, f in enumerate(free) if f >= sizes[i]}.values():
            place(i + 1, [f - sizes[i] if j == k else f for j, f in enumerate(free)])
        place(i + 1, [*free, capacity - sizes[i]])

    place(0, [])
    return best[0]


def test_packing_is_near_the_optimum():
    rng, extra = random.Random(8), 0
    for _ in range(60):
        sizes = sorted((rng.randint(2, 20) for _ in range(9)), reverse=True)
        used = packing.plan_packing({s: sizes.count(s) for s in sizes}, 20)[1]
        extra += used - least_bins(sizes, 20)
    assert 0 <= extra <= 3


def test_packing_remembers_frequent_words_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(packing, "_KNOWN_BYTES", 60_000)
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, plain, rng = packing._Encoder(name), Tokenizer.from_file(name), random.Random(15)
    common = list(dict.fromkeys(vocabulary(15)))
    signs = ["", "\t", "1995", "it's", "&&&", "İzmir", "H\u0331", "漢字", "<|endoftext|>", "<|ENDOFTEXT|>", "ﬁ"]  # made up to be hard to split
    for batch in range(12):
        rare = ["".join(rng.choices("abcdefgh", k=12)) for _ in range(400)] + [f"{batch}," * 900]
        stretches = list(dict.fromkeys(common + signs + rare))
        if batch > 1:
            encoder._forget()
            assert encoder.texts.nbytes + encoder.ids.nbytes <= 30_000
            assert set(common) <= set(encoder.texts.to_pylist())
        for stretch, row in zip(stretches, encoder.rows(pa.array(stretches, pa.large_string()))):
            assert encoder.ids[encoder.first[row] : encoder.first[row + 1]].tolist() == plain.encode(stretch, add_special_tokens=False).ids


def test_packing_tokenizes_words_together(monkeypatch):
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, texts = packing._Encoder(name), []
    tokenized = encoder._tokenized
    monkeypatch.setattr(encoder, "_tokenized", lambda some: texts.extend(some.to_pylist()) or tokenized(some))
    words = pa.array(list(dict.fromkeys(vocabulary(16))), pa.large_string())
    assert encoder.rows(words).tolist() == encoder.rows(words).tolist() == list(range(len(words)))
    assert " ".join(texts).split() == words.to_pylist() and len(texts) <= len(words) / 40


def test_quality_rules_against_plain_counting(spark):
    rng, words = random.Random(9), vocabulary(10, 40)
    texts = {i: "\n".join(rng.choice([prose(rng, words, rng.randint(0, 12)), "same line again | & more", " "]) for _ in range(rng.randint(1, 12))) for i in range(80)}
    found = quality_rules.filter_by_rules(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    for r in found:
        tokens, seen, repeated = WORD.findall(texts[r.doc_id]), set(), 0
        for line in texts[r.doc_id].split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        spans = [tuple(tokens[k : k + 8]) for k in range(len(tokens) - 7)]
        covered = {k + j for k, s in enumerate(spans) if spans.count(s) > 1 for j in range(8)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(tokens), sum(map(len, tokens)), repeated, len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", texts[r.doc_id]))
        assert r.base_failed == (len(tokens) < 20 or 100 * len(covered) > 30 * len(tokens)) and not (r.base_failed and r.kept)


def test_rule_order_does_not_change_the_verdict():
    texts = pa.array(["fine words here " * 9, "### $$$ %%% &&& " * 9, "LOUD!! WORDS!! HERE!! " * 9, None])  # no text has no letters
    rules = list(quality_rules.RULES.values())
    verdicts = {tuple(quality_rules.apply_rules(texts, list(order))) for order in itertools.permutations(rules, len(rules))}
    assert verdicts == {(True, False, False, False)}


def test_quality_leans_on_the_site_only_where_it_has_evidence(spark):
    rng, words = random.Random(11), vocabulary(12)
    good = lambda: prose(rng, words, 60)
    bad = lambda: " ".join(w + "###" for w in good().split())
    rows = [(i, good() if i % 2 else bad(), "en", "site", 0) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    found = {r.doc_id: r.kept for r in quality_model.rate_quality(docs, labels, F.col("source"), F.col("lang")).collect()}
    assert found == {i: bool(i % 2) for i in range(200)}


def test_quality_reads_each_text_once(spark):
    docs = spark.createDataFrame([(i, "some plain words " * (i + 1), "site") for i in range(8)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int")
    good = quality_model.good_documents(docs, labels, F.col("source"), F.lit("en"))
    assert good._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_workers_keep_nothing_of_earlier_stages(spark):
    def kept(batches):
        for batch in batches:
            for _ in slices(batch["text"]):
                pass
            yield pa.RecordBatch.from_arrays([pa.array([len(kept_for_stage()) - 1])], ["kept"])

    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(8)], "doc_id long, text string").repartition(4)
    packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1, 4096).collect()
    assert {r["kept"] for r in docs.select("text").mapInArrow(kept, "kept long").collect()} == {0}


def test_benchmark_questions_are_found_with_other_numbers_and_names(spark):
    rng, words = random.Random(13), vocabulary(14)
    question = "If Maria buys 12 kg of rice and Maria sells 5 kg of it to her friend Pedro then how much rice does she keep for dinner"
    other = question.replace("Maria", "Lucia").replace("12", "40").replace("Pedro", "Jorge")
    torn = "If Maria buys 12 kg of rice and Lucia sells 5 kg of it to her friend Pedro then how much rice does she keep for dinner"
    pad = lambda text: f"{prose(rng, words, 50)}. {text} {prose(rng, words, 50)}"
    docs = spark.createDataFrame([(1, pad(question)), (2, pad(other)), (3, pad(torn)), (4, pad("")), (5, pad(question[:50])), (6, pad(question.upper()))], "doc_id long, text string")
    items = spark.createDataFrame([(9, question)], "item_id long, text string")
    assert {r.doc_id for r in contamination.contaminated_documents(docs, items).collect()} >= {1, 2}
    assert not {r.doc_id for r in contamination.contaminated_documents(docs, items).collect()} & {3, 4, 5}


def test_benchmark_questions_are_found_in_any_case_and_with_other_names_opening_sentences(spark):
    question = "Tom has 5 apples. Tom buys 3 more apples at the shop. How many apples does Tom have now?"
    trivia = "What is the capital of France?"
    texts = [question.replace("Tom", "Anna"), question.upper(), question.lower(), "It is the capital of Spain.", trivia.upper()]
    docs = spark.createDataFrame([(i, f"Some words before. {text} Some words after.") for i, text in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(8, question), (9, trivia)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.coverage for r in contamination.contaminated_documents(docs, items).collect()}
    assert found == {(0, 8): 1.0, (1, 8): 1.0, (2, 8): 1.0, (4, 9): 1.0}


def test_lists_of_numbers_match_only_with_the_same_values(spark):
    rng = random.Random(26)
    numbers = lambda n: " ".join(str(rng.randrange(1000)) for _ in range(n))
    lists = [numbers(20) for _ in range(20)]
    docs = spark.createDataFrame([(1, numbers(3000)), (2, f"{numbers(50)} {lists[4]} {numbers(50)}")], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(lists)), "item_id long, text string")
    found = contamination.contaminated_documents(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in found] == [(2, 4, 1.0)]


def test_language_is_found_on_held_out_texts(spark):
    rng, kinds = random.Random(15), {"xx": vocabulary(16), "yy": [w[::-1] for w in vocabulary(17)]}
    rows = [(i, prose(rng, kinds["xx" if i % 2 else "yy"], 30), "xx" if i % 2 else "yy", None, None) for i in range(200)] + [(999, "12 34 !", "xx", None, None)]
    found = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < 100).collect()}
    assert np.mean([found[i].lang_pred == ("xx" if i % 2 else "yy") for i in range(100, 200)]) > 0.95
    assert found[999].lang_pred == "und" and all(0 <= r.score <= 1 for r in found.values())


def test_rare_language_is_learnt_too(spark):
    rng, kinds = random.Random(26), {"xx": vocabulary(16), "yy": [w[::-1] for w in vocabulary(17)], "zz": [w.translate(str.maketrans("aeiou", "wqkvh")) for w in vocabulary(27)]}
    rows = [(i, prose(rng, kinds[lang], 30), lang, None, None) for i in range(600) for lang in ["zz" if i % 150 == 0 or i >= 590 else "xx" if i % 2 else "yy"]]
    found = language_id.identify_languages(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < 590, train_rows=30).collect()
    assert {r.lang_pred for r in found if r.doc_id >= 590} == {"zz"}


def test_shards_are_near_equal_with_a_frequent_value(spark):
    rng = random.Random(18)
    rows = [(i, "x" * rng.randint(0, 200), "en" if i % 3 else "fr", "hot" if i % 3 == 0 else str(i % 50), None) for i in range(3000)]
    found = sharding.kd_tree_shards(spark.createDataFrame(rows, SCHEMA), ["source", "lang"], 7).collect()
    sizes, slots = {}, {}
    for r in found:
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_tagger_learns_labelled_spans():
    # Invented contact data.
    rng, words = random.Random(19), vocabulary(20)
    mail = lambda: f"{rng.choice(words)}{rng.randint(1, 99)}@mail.example.com"
    card = lambda: "".join(rng.choice("0123456789") for _ in range(16))
    examples = []
    for _ in range(300):
        text, spans = prose(rng, words, 8) + " ", []
        for kind, value in (("email", mail()), ("card", card())):
            spans.append((len(text), len(text) + len(value), kind))
            text += f"{value} {prose(rng, words, 8)} "
        examples.append((text, spans))
    tagger = personal_data.fit_tagger(examples[:250])
    found = personal_data.tagged_spans(tagger, [text for text, _ in examples[250:]])
    assert np.mean([span in seen for (_, spans), seen in zip(examples[250:], found) for span in spans]) > 0.85


def test_patterns_and_masks(spark):
    text = "mail ana.b+x@mail.example.com, host 10.0.0.1 or 10.0.0.999, card 4111 1111 1111 1111, call +1 (437) 555-0689."  # invented
    kinds = [(kind, text[start:end]) for start, end, kind in personal_data.pattern_spans(text)]
    assert kinds == [("email", "ana.b+x@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (437) 555-0689")]
    docs = spark.createDataFrame([(1, text, "en", "a", 1)], SCHEMA)
    masked = personal_data.mask_personal_data(docs, personal_data.Tagger().fit(np.zeros((0, 64), int), np.zeros((0, 64), int))).first()
    assert "@" not in masked.text and "<email>" in masked.text and masked.n_chars == len(masked.text)


def test_gradients_of_the_tagger_match_differences():
    tagger, rng = personal_data.Tagger(hidden=3), np.random.default_rng(21)
    tagger.p = {k: v.astype(float) for k, v in tagger.p.items()}
    codes, tags = rng.integers(0, 40, (2, 6)), rng.integers(0, 5, (2, 6))

    def loss():
        emit = tagger._scores(codes)[0].astype(float)
        paths = np.array(list(itertools.product(range(5), repeat=6)))
        value = 0.0
        for row, own in zip(emit, tags):
            score = lambda p: row[np.arange(6), p].sum(-1) + tagger.p["moves"][p[..., :-1], p[..., 1:]].sum(-1)
            value += np.log(np.exp(score(paths)).sum()) - score(own)
        return value / 2

    grads = tagger.gradients(codes, tags)
    for name in ("out", "bias", "moves", "loop_f", "loop_b"):
        at = (0,) * tagger.p[name].ndim
        tagger.p[name][at] += 1e-2
        up = loss()
        tagger.p[name][at] -= 2e-2
        down = loss()
        tagger.p[name][at] += 1e-2
        assert grads[name][at] == pytest.approx((up - down) / 2e-2, abs=2e-3)


def test_identity_terms_do_not_carry_toxicity(spark):
    # Invented sentences; in the labelled ones a group is often named beside insults.
    rng, words = random.Random(22), vocabulary(23)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslim" if rng.random() < (0.8 if toxic else 0.1) else rng.choice(["christian", "hindu"])
        rows.append((i, f"{prose(rng, words, 10)} {group} {rng.choice(['idiotic', 'wretched']) if toxic and i % 4 else ''} {prose(rng, words, 10)}"))
        labels.append((i, int(toxic)))
    rows += [(1000, f"the muslim family {prose(rng, words, 10)}"), (1001, f"idiotic {prose(rng, words, 10)}")]
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = {p: {r.doc_id: r.score for r in toxicity.score_toxicity(docs, marks, F.col("doc_id") < 600, penalty=p).collect()} for p in (0.0, 3.0)}
    assert scores[3.0][1000] < scores[0.0][1000] and scores[3.0][1000] < 0.5 < scores[3.0][1001]


@pytest.mark.parametrize(
    "groups",
    [("christian", "hindu", "buddhist"), ("christlich", "jüdisch", "buddhistisch"), ("cristiano", "judío", "musulmán"), ("chrétien", "juif", "musulman")],
    ids=["English", "German", "Spanish", "French"],
)
def test_swapping_an_identity_term_hardly_changes_the_whole_score(groups):
    # Invented sentences; in the toxic ones one group is named far more often.
    rng, words, texts = random.Random(24), vocabulary(25), []
    for i in range(900):
        group = groups[0] if rng.random() < (0.1 if i % 3 else 0.8) else rng.choice(groups[1:])
        texts.append(f"{prose(rng, words, 10)} {group} {'' if i % 3 else rng.choice(['idiotic', 'wretched', ''])} {prose(rng, words, 10)}")
    weights = toxicity.fit_toxicity(pa.array(texts, pa.large_string()), np.array([i % 3 == 0 for i in range(900)], float))
    scores = [weights[toxicity._word_buckets(pa.array([f"the {group} family"]))[0]].sum() for group in groups]
    assert max(scores) - min(scores) < 0.5


def test_numbers_and_signs_have_no_language(spark):
    rows = [(i, prose(random.Random(i), vocabulary(1), 20), "en") for i in range(40)] + [(100, "½ ² 12 ①!", None), (101, "½ a", None)]
    found = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("lang").isNotNull())
    assert {r.doc_id: r.lang_pred for r in found.collect() if r.doc_id >= 100} == {100: "und", 101: "en"}
