"""Corpus operators against brute force, with nulls, empty and repeated rows.

All texts, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm import log_bilinear
from eventide.llm import near_duplicates as duplicates
from eventide.llm.components import smallest_reachable
from eventide.llm.decontamination import benchmark_leaks, find_items, index_items
from eventide.llm.language_model import Numbers, fit, language_scores, tokens_of
from eventide.llm.license_scan import TEMPLATES, license_notices
from eventide.llm.near_duplicates import BANDS, CLOSE, LONG, ROWS, SIMILARITY, near_duplicates
from eventide.llm.personal_data import find_personal_data, mask, masked, personal_data
from eventide.llm.quality import quality_scores
from eventide.llm.source_mix import mix_sources
from eventide.llm.tables import staged
from eventide.llm.text import text_runs, words_of
from eventide.llm.token_counts import token_counts
from eventide.llm.toxicity import categories, fit_chain, term_families, toxicity
from eventide.llm.vector_search import nearest_by_product

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru", "so", "ta", "vi") for b in ("den", "fer", "gam", "hil", "jot")]
SCHEMA = "doc_id long, text string, lang string, source string, size string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(8, 90)) for _ in range(60)]
    texts += [t.rsplit(" ", 1)[0] + " other" for t in texts[:20]] + texts[20:25]
    texts += [None, "", " \n ", "one two", "one  TWO", sentence(rng, 30_000), "x" * 200_000]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 5}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).cache()


def test_near_duplicates(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    got = near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {(r[0], r[1], r[2], r[3]) for r in got} == {(i, len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_a_large_group_is_joined_by_few_links(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join([*words[:i % 60], f"other{i}", *words[i % 60 + 1:]]) for i in range(1200)]
    links, labelled = [], []

    def counted(df, name):
        out = staged(df, name)
        if name == "links":
            links.append(out.count())
        return out

    def late(edges):
        """Leaves all texts apart at first, so that all of them are compared."""
        labelled.append(edges)
        return smallest_reachable(edges if len(labelled) > 1 else edges.limit(0))

    monkeypatch.setattr(duplicates, "staged", counted)
    monkeypatch.setattr(duplicates, "smallest_reachable", late)
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["component_id"] for r in got} == {0}
    assert links[-1] < BANDS * len(texts)


def test_long_signatures_lose_fewer_links_than_bands():
    alike = SIMILARITY[0] / SIMILARITY[1]
    lost = sum(math.comb(LONG, k) * alike ** k * (1 - alike) ** (LONG - k) for k in range(math.ceil(CLOSE * LONG)))
    assert lost <= (1 - alike ** ROWS) ** BANDS


def test_mix_meets_targets(docs):
    rows = mix_sources(docs, keep=("text",)).collect()
    assert len(rows) == docs.count()
    for source_target in {(r["source_size"], r["target"]) for r in rows}:
        own = [r for r in rows if (r["source_size"], r["target"]) == source_target]
        assert abs(sum(r["taken"] for r in own) - source_target[1]) <= 1
        assert all(0 <= r["taken"] <= 2 * r["size"] for r in own)
    assert sorted(map(repr, rows)) == sorted(map(repr, mix_sources(docs, keep=("text",)).collect()))


def test_mix_holds_the_words_taken(spark, docs):
    # without the text that is longer than all others together, some documents are left out
    docs = docs.where("text is null or length(text) < 100000").dropDuplicates(["doc_id"]).withColumn("n_chars", F.length("text"))
    taken = mix_sources(docs, keep=("text", "source")).collect()
    mix = corpus_pipeline.mix(spark, docs, "")
    assert mix.columns == docs.columns
    texts: dict[int, list[str]] = {}
    for r in mix.collect():
        assert r["n_chars"] == len(r["text"]) and r["size"] == "clash"
        texts.setdefault(r["doc_id"], []).append(r["text"])
    cut = 0
    for r in taken:
        own = sorted(texts.pop(r["doc_id"], []), key=len, reverse=True)
        assert sum(len(t.split()) for t in own) == r["taken"]
        assert all(t == r["text"] for t in own[:-1]) and all(r["text"].startswith(t) for t in own)
        cut += any(t != r["text"] for t in own)
    assert not texts and 0 < cut <= len({r["source"] for r in taken})
    assert {0, 1, 2} <= {r["taken"] // r["size"] for r in taken if r["size"]}


def test_token_counts_equal_those_of_whole_texts(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in token_counts(docs, path).collect():
        n = len(whole.encode(texts[r["doc_id"]], add_special_tokens=False))
        assert (r["n_tokens"], r["n_bytes"], r["over_limit"]) == (n, len(texts[r["doc_id"]].encode()), n > 1024)


def test_leaks_are_found_after_edits(spark, docs):
    rng = random.Random(8)
    items = [(k, " ".join(f"{w}{k}" for w in sentence(rng, 30).split())) for k in range(12)]
    edited = []
    for k, text in items:
        words = text.split()
        words[k] = "changed"
        del words[29 - k]
        edited.append((1000 + k, f"{sentence(rng, 20)} {' '.join(words)} {sentence(rng, 20)}", "en", "s", ""))
    found = benchmark_leaks(docs.union(spark.createDataFrame(edited, SCHEMA)),
                            spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string")).collect()
    assert {(r["doc_id"] - 1000, r["item_id"]) for r in found} == {(k, k) for k in range(12)}
    assert all(r["edits"] == 2 for r in found)


def test_leaks_are_found_wherever_the_edits_are(spark):
    rng = random.Random(21)
    items = {n: [f"{w}{n}x{i}" for i, w in enumerate(sentence(rng, n).split())] for n in (7, 8, 10, 14, 16, 17, 20, 32)}
    rows, expected = [], set()
    for n, words in items.items():
        edits = n * 15 // 100
        for at in range(n - edits + 1):
            for new in ([], [f"new{at}"] * edits):
                edited = words[:at] + new + words[at + edits:]
                expected.add((len(rows), n))
                rows.append((len(rows), f"{sentence(rng, 20)} {' '.join(edited)} {sentence(rng, 20)}"))
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        [(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(0, 0.2, (700, 12)), 2)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    odd = [(900, None), (1000, [float("nan")] * 12), (1100, [None] * 12), rows[200]]
    got = {tuple(r) for r in nearest_by_product(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    whole = np.floor(values * 1024).astype(np.int64)
    expected = set()
    for q in range(0, 700, 100):
        order = [i for i in np.lexsort((np.arange(700), -(whole @ whole[q]))) if i != q][:10]
        expected |= {(q, k, int(i), int(whole[i] @ whole[q])) for k, i in enumerate(order, 1)}
    assert got == expected


def test_personal_data_is_found_and_masked(spark):
    text = "é mail bob.x@mail.example.org or 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 call +49 (30) 123-4567."
    assert [(k, text[a:b]) for k, a, b in find_personal_data(text)] == [
        ("email", "bob.x@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
        ("phone", "+49 (30) 123-4567")]
    assert mask(text, None) == "é mail <EMAIL> or 10.0.0.256 <IP>, <CARD> call <PHONE>."


def test_patterns_equal_plain_regular_expressions():
    plain = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]

    def holds(kind: str, text: str) -> bool:
        if kind == "ip":
            return all(int(part) <= 255 for part in text.split("."))
        return kind == "email" or 9 <= len(re.findall("[0-9]", text)) <= 15

    rng = random.Random(11)
    for alphabet in ("a@.b-1", "12.30", "+12 (3)-", "a@.1+2 é"):
        for _ in range(4000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40)))
            expected = [(k, *m.span()) for k, p in plain for m in re.finditer(p, text) if holds(k, m[0])]
            assert [s for s in find_personal_data(text) if s[0] != "card"] == expected, text


def test_terms_that_reveal_an_entity(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 12) + (" zorblatt ann@site.example " if i < 5 else " ") + sentence(rng, 12)) for i in range(200)]
    found = personal_data(spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")).collect()
    texts = dict(rows)
    terms = {texts[r["doc_id"]][int(a):int(b)] for r in found for a, b in re.findall(r"term:(\d+):(\d+)", r["spans"])}
    assert len(found) == 202 and terms == {"zorblatt"}


def test_terms_stay_with_their_text_when_ids_repeat(spark):
    rng = random.Random(12)
    rows = [(7 if i < 2 else None if i < 4 else i, f"{'come here ' * i if i < 4 else ''}{sentence(rng, 12)} zorblatt ann@site.example")
            for i in range(8)]
    rows += [(7, "they want to stay where they are and say nothing at all"), (7, None)]
    rows += [(100 + i, sentence(rng, 24)) for i in range(150)]
    hidden = masked(spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, places string")).collect()
    expected = [(i, t and t.replace("zorblatt ann@site.example", "<TERM> <EMAIL>"), "clash") for i, t in rows]
    assert sorted(map(repr, map(tuple, hidden))) == sorted(map(repr, expected))


def test_licenses(spark):
    rows = [(1, "some words\nReleased under the MIT License.\nmore"), (2, "licensed under CC-BY-NC 4.0"), (3, None),
            (4, "the license of the house"), (5, "")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["license"] for r in found} == {1: "MIT", 2: "CC-BY-NC-4.0", 3: None, 4: None, 5: None}


def test_places_are_not_licenses(spark):
    rows = [(1, "He did his doctorate under MIT professor Smith."), (2, "The study ran under the MIT energy programme."),
            (3, "The tool is released under MIT."), (4, "The tool is available under the MIT licence.")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["license"] for r in found} == {1: None, 2: None, 3: "MIT", 4: "MIT"}


def test_licenses_amid_other_words(spark):
    mit = next(text for name, text in TEMPLATES if name == "MIT" and len(text) > 200)
    rows = [(1, "The parser was written in 2019 and is released under the MIT License."),
            (2, f"{'some words before ' * 20}{mit} {'and many more after it ' * 40}"),
            (3, "Mail us. Released under\nthe MIT License. Have fun with it and tell others"),
            (4, "He was released under the condition that the license of the house stays")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["license"], r["licenses"]) for r in found} == {
        1: ("MIT", ["MIT"]), 2: ("MIT", ["MIT"]), 3: ("MIT", ["MIT"]), 4: (None, [])}


def test_neighbouring_licenses_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} as "
           "published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version.")
    notices = [
        ("GPL-2.0", gnu.format("General Public License", 2)), ("GPL-3.0", gnu.format("General Public License", 3)),
        ("LGPL-2.1", gnu.format("Lesser General Public License", 2.1)), ("LGPL-3.0", gnu.format("Lesser General Public License", 3)),
        ("AGPL-3.0", gnu.format("Affero General Public License", 3)),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
        ("LGPL-2.1", "Distributed under the LGPL v2.1"), ("GPL", "It is free under the GNU General Public License."),
        ("BSD", "Released under the BSD License."), ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
        ("MIT", "This project is licensed under the MIT License."), ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
        ("MPL-2.0", "Available under the MPL 2.0."), ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
        ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
        *((name, text) for name, text in TEMPLATES if len(text) > 100)]
    rows = [(i, f"some words\n{text}\nmore words") for i, (_, text) in enumerate(notices)]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["license"], r["licenses"]) for r in found} == {
        i: (name, [name]) for i, (name, _) in enumerate(notices)}


def test_classifiers_on_unseen_documents(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        bad, junk = i % 4 == 0, i % 5 == 0
        words = sentence(rng, 40).split()
        words[10:10] = ["grobian", "blark"] if bad else []
        rows.append((i, " ".join(f"{w}###" for w in words) if junk else " ".join(words)))
        labels += [(i, int(not junk), int(bad))] if i < 400 else []
    docs = spark.createDataFrame([*rows, (999, None)], "doc_id long, text string")
    known = spark.createDataFrame([*labels, (5000, None, None)], "doc_id long, quality int, toxic int")
    assert {r["doc_id"] for r in toxicity(docs, known).collect() if r["toxic"]} == set(range(0, 600, 4))
    quality = {r["doc_id"]: r["predicted"] for r in quality_scores(docs, known).collect()}
    assert all(quality[i] == int(i % 5 != 0) for i in range(600))


def test_items_that_share_a_sentence():
    """Made-up items with the same 15 words: a text that repeats them holds none, and the right one is found at once."""
    rng = random.Random(4)
    shared = [f"common{k}" for k in range(15)]
    items = [" ".join([f"{rng.random()}" for _ in range(10)] + shared + [f"{rng.random()}" for _ in range(10)])
             for _ in range(2000)]
    texts = [" ".join(shared * 40), " ".join(shared * 10 + items[7].split()[:20] + ["other"] + items[7].split()[21:]),
             "before " + items[1234] + " after"]
    run = next(text_runs(pa.array(texts)))
    words = words_of(run)
    started = time.perf_counter()
    found = find_items(index_items(list(range(len(items))), items), words.hashes, words.bounds)
    assert found == [(1, 7, 150, 185, 1), (2, 1234, 1, 36, 0)]
    assert time.perf_counter() - started < 5


def test_language_scores(docs):
    """Counts and the base score equal a plain computation."""
    texts = [(r["doc_id"], re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")) + [None])
             for r in docs.collect()]
    counts = Counter(word for i, words in texts if zlib.crc32(str(i).encode()) % 10 or i is None for word in words)
    total = sum(counts.values())
    expected = sorted((i is not None and zlib.crc32(str(i).encode()) % 10 == 0, len(words), sum(counts[w] > 0 for w in words), total,
                       round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words), 4))
                      for i, words in texts)
    rows = language_scores(docs).collect()
    assert expected == sorted((r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4))
                              for r in rows)
    assert all(r["score"] < 0 for r in rows)


def test_words_are_scored_by_what_stands_before_them(spark):
    """Made-up texts in which each of 60 words has its own successor: unseen texts in that order are likelier."""
    rows = [(i, " ".join(f"w{(i + k * 7) % 60}" for k in range(300))) for i in range(400)]
    rows.append((1000, " ".join(f"w{k * 11 % 60}" for k in range(300))))
    scores = {r["doc_id"]: r for r in language_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    unseen = [r for r in scores.values() if r["held_out"]]
    assert unseen and all(r["score"] > 0.6 * r["base_score"] for r in unseen)
    assert scores[1000]["score"] < min(r["score"] for r in unseen)


def test_model_learns_from_every_token(spark):
    """In a text of 5000 different words, each of them changes what the model knows about it."""
    text = " ".join(f"w{i}" for i in range(5000))
    (run,) = text_runs(pa.array([text]))
    tokens = tokens_of(run)[0]
    vocabulary, numbers = log_bilinear.Vocabulary.of(np.ones(len(tokens) + 1)), Numbers.of(tokens)
    learned = fit(spark.createDataFrame([(text,)], "text string"), vocabulary, numbers, len(tokens))
    before, after = (log_bilinear.model_of(flat, vocabulary).levels[-1] for flat in (log_bilinear.untrained(vocabulary), learned))
    assert (before != after).any(axis=1)[numbers(tokens)].all()


def test_parts_of_a_text_hold_every_token_once():
    """A part moves the vector of the only word in a text of one token; the other parts leave the model as it was."""
    vocabulary = log_bilinear.Vocabulary.of(np.ones(8))
    flat, one = log_bilinear.untrained(vocabulary), (np.array([3]), np.array([0, 1]))
    moved = [(log_bilinear.train(flat, vocabulary, [one], 1, 3, part) != flat).any() for part in range(3)]
    assert sum(moved) == 1


def test_model_chances_add_up_to_one():
    """Over the whole vocabulary, after any words."""
    counts = np.arange(50, 0, -1)
    vocabulary = log_bilinear.Vocabulary.of(counts)
    text = np.arange(200) * 7 % 50, np.array([0, 120, 200])
    model = log_bilinear.model_of(log_bilinear.train(
        log_bilinear.untrained(vocabulary), vocabulary, [text] * 20, 1, 1.0, 0), vocabulary)
    texts = np.column_stack([np.tile([4, 8, 15], (50, 1)), np.arange(50)]).ravel()
    chances = log_bilinear.log_chances(model, vocabulary, texts, np.arange(0, 201, 4), 1)[3::4]
    assert (10 ** chances).sum() == pytest.approx(1, abs=1e-4)


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates(none), mix_sources(none), toxicity(none, labels), quality_scores(none, labels),
                   language_scores(none), personal_data(none), benchmark_leaks(none, items), license_notices(none)):
        assert result.count() == 0


def test_toxicity_is_predicted_from_earlier_categories():
    """The last model gives another probability if those before it do, and terms of a kind form a family."""
    rng = np.random.default_rng(5)
    kind = rng.integers(0, 4, 800)  # 3: not toxic
    features = np.column_stack([(kind == k) & (rng.random(800) < 0.8) for k in (0, 0, 1, 1, 2, 2)]).astype(np.float32)
    toxic = (features.sum(axis=1) > 0).astype(np.float64)
    families = term_families(features[toxic > 0])
    assert all(families[k] == families[k + 1] for k in (0, 2, 4)) and len(set(families.tolist())) == 3
    chain = fit_chain(features, categories(features, toxic))
    usual = chain.probabilities(features)[:, -1]
    assert ((usual > 0.5) == (toxic > 0)).all()
    chain.weights[0][-1] -= 5  # the first family is found less likely
    assert (chain.probabilities(features)[:, -1] < usual - 1e-4).any()
