"""Corpus operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hostlens.llm import exact_dedup, jaccard_join, language_id, packing, quality_rules, substring_dedup, toxicity
from hostlens.llm.chat_format import END, START, format_conversations, read_back
from hostlens.llm.license_scan import scan_licenses, signature_rules
from hostlens.llm.source_mixing import mix_sources

WORDS = [f"w{k}" for k in range(400)]
PASSAGE = " ".join(WORDS[:60])
# Nulls, empty and blank texts, copies, a long word, near copies and a shared passage.
TEXTS = [None, "", " \t\n", "one", "One", "a b", "a  b\n", "ab", "x" * 3000, PASSAGE, PASSAGE + " end", "start " + PASSAGE,
         " ".join(WORDS), " ".join(WORDS[:399] + ["other"]), " ".join(WORDS) + " ", " ".join(WORDS[200:]),
         "é ü MIT license, ＭＩＴ", "same line\nsame line\nsame line"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "s" if i % 3 else None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.mark.parametrize("bits", [64, 2])
def test_exact_copies(docs, empty, bits):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest())
                for t, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exact_dedup.find_duplicates(docs, bits).collect()} == expected
    assert exact_dedup.find_duplicates(empty).count() == 0


def test_chunks_follow_content(spark):
    text = " ".join(hashlib.sha256(str(k).encode()).hexdigest() for k in range(400))
    rows = spark.createDataFrame([(1, text), (2, "shifted " + text)], "doc_id long, text string")
    a, b = (r["recipe"] for r in exact_dedup.recipes(rows).orderBy("doc_id").collect())
    assert len(a) > 5 and a[1:] == b[-len(a) + 1:]


@pytest.mark.parametrize("bits", [22, 28])
def test_repeated_passages(docs, empty, bits):
    first, expected = {}, set()
    split = [(t or "").encode().split() for t in TEXTS]
    for i, words in enumerate(split):
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    for i, words in enumerate(split):
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for j in range(13)}
        expected.add((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    assert {tuple(r) for r in substring_dedup.remove_repeats(docs, sketch_bits=bits).collect()} == expected
    assert substring_dedup.remove_repeats(empty, sketch_bits=22).count() == 0


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 30)])
def test_similar_documents(docs, empty, width, percent):
    sets = []
    for text in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {tuple(r) for r in jaccard_join.link_documents(docs, width, percent).collect()}
    assert got == {(i, len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard_join.link_documents(empty).count() == 0


def test_packing(docs, empty):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    plain = Tokenizer.from_file(str(Path(folder, "byte_bpe_50k.json")))
    vocabulary = Path(folder, "byte_bpe_50k.tiktoken").read_bytes()
    encoder = packing.Encoder(vocabulary)
    for text in [*filter(None, TEXTS), "a  b \n c", "it's  1234 ½²\n\n\nx   y ", "<|endoftext|> ok", "a <|endoftext|><|endoftext|>", "<|endoftext| >"]:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)
    rows = packing.pack_documents(docs, vocabulary, capacity=100).toPandas()
    assert set(rows["doc_id"]) == set(range(len(TEXTS)))
    for _, pieces in rows.groupby("doc_id"):
        pieces = pieces.sort_values("piece")
        assert (pieces["length"][1:] == 100).all()
        assert list(pieces["start"]) == [0, *pieces["length"].cumsum()[:-1]]
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 100
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_fullest_combination():
    assert sum(n * c for n, c in packing.fullest({7: 2, 5: 1, 3: 9}, 22).items()) == 22
    assert packing.fullest({7: 1}, 5) == {}


def test_source_mix(spark, docs, empty):
    rows = spark.createDataFrame([(i, "w " * (i % 40), f"s{i % 3}") for i in range(3000)], "doc_id long, text string, source string")
    mix = mix_sources(rows)
    for r in mix.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target"),
                                       F.max("copies").alias("most"), F.count("*").alias("n")).collect():
        assert abs(r["taken"] - r["target"]) <= 40 and r["most"] <= 2 and r["n"] == 1000
    assert sorted(mix.collect()) == sorted(mix_sources(rows.repartition(7)).collect())
    assert mix_sources(docs).count() == len(TEXTS) and mix_sources(empty).count() == 0


def test_chat_windows_keep_every_text_once(spark):
    # Made-up turns with the template's own marks inside.
    said = ["<|im_end|>", "<\\|x", None, "a <" * 300, "<", "|im_end|>\n", "word " * 700, "end\n"]
    turns = [(c, t, "system" if t == 0 else "assistant" if t % 2 else "user", said[(t + c) % len(said)])
             for c in range(4) for t in range(12)]
    frame = spark.createDataFrame([(*t, "more") for t in turns], "conv_id long, turn long, role string, text string, window string")
    windows = format_conversations(frame, budget=200, history=60)
    assert windows.groupBy("conv_id").count().where("count > 1").count() == 4
    for r in read_back(windows).collect():
        own = [(role, text or "") for c, _, role, text in turns if c == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == own
        assert r["trained"] == "".join(text for role, text in own if role == "assistant")
    assert all(w["text"].startswith(START + "system") and w["text"].endswith(END + "\n") for w in windows.collect())
    assert format_conversations(frame.limit(0)).count() == 0


def test_licenses(spark, docs, empty):
    assert len(signature_rules()) > 200
    text = "Intro. Licensed under the GNU General Public License, version 3. MIT-License; cc by, Apache\nlicense 2.0"
    r = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert {k: v for k, v in r["places"].asDict().items()} == {"gpl": [4], "mit": [10], "cc-by": [12], "apache": [14]}
    assert [(h["label"], h["start"]) for h in r["hits"]] == [("gpl", 1), ("mit", 10), ("cc-by", 12), ("apache", 14)]
    rows = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert rows[0]["n_words"] == 0 and rows[0]["hits"] == [] and rows[16]["places"]["mit"] == [1]
    assert scan_licenses(empty).count() == 0


@pytest.mark.parametrize("text, label", [
    ("Licensed under the BSL 1.1", "bsl-1.1"), ("BUSL-1.1", "bsl-1.1"), ("BSL-1.0", "boost"), ("GPLv3", "gpl"), ("GNU GPLv2+", "gpl"),
    ("LGPLv2.1 or later", "lgpl"), ("under AGPL3", "agpl"), ("MIT-licensed code", "mit"), ("BSD-licensed", "bsd"),
    ("the Apache2 license", "apache"), ("covered by Apache2", "apache"), ("restart apache2 now", None), ("the EPL season starts", None),
    ("released under the EPL", "epl"), ("EPL-2.0", "epl")])
def test_licence_names(spark, text, label):
    hits = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["hits"]
    assert [h["label"] for h in hits] == ([label] if label else [])


def spelled_out(pattern):
    """Texts that match ``pattern``, with each of its alternatives in one at least."""
    def branches(at):
        found = []
        while True:
            texts, at = sequence(at)
            found += texts
            if at == len(pattern) or pattern[at] == ")":
                return found, at + 1
            at += 1

    def sequence(at):
        parts = []
        while at < len(pattern) and pattern[at] not in "|)":
            if pattern.startswith("(?!", at):
                at = branches(at + 3)[1]
                continue
            if pattern[at] == "(":
                texts, at = branches(at + 1)
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                texts, at = list(pattern[at + 1:end].replace("-", "")), end + 1
            elif pattern[at] == "\\":
                texts, at = ["éservé"], at + 2
            else:
                texts, at = [pattern[at]], at + 1
            if pattern[at:at + 1] in ("?", "+"):
                texts, at = texts + [""] * (pattern[at] == "?"), at + 1
            parts.append(texts)
        return ["".join(p[k % len(p)] for p in parts) for k in range(max(map(len, parts), default=1))], at

    return branches(0)[0]


def test_every_licence_name_is_found_alone(spark):
    rows = [(label, text) for _, label, _, pattern, _ in signature_rules() for text in spelled_out(pattern)]
    found = scan_licenses(spark.createDataFrame([(f"{label}: {text}", text) for label, text in set(rows)], "doc_id string, text string"))
    missed = [r["doc_id"] for r in found.collect() if r["doc_id"].split(": ")[0] not in {h["label"] for h in r["hits"]}]
    assert len(rows) > 1000 and missed == []


def test_licence_statements(spark):
    expected = {
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["cc-by-sa"],
        "Creative Commons Zero": ["cc0"], "OpenRAIL-M": ["openrail"], "Released under Apache 2.0": ["apache"],
        "distributed under MIT": ["mit"], "available under MPL 2.0": ["mpl"], "BSD 3-Clause": ["bsd"],
        "proprietary and confidential": ["proprietary"], "Tous droits réservés": ["all-rights-reserved"],
        "Alle Rechte vorbehalten": ["all-rights-reserved"], "Redistribution and use in source and binary forms": ["bsd"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy": ["mit"],
        "Wir fahren mit 3 Leuten": [], "published by MIT Press": [], "Apache 2.4 server": []}
    found = scan_licenses(spark.createDataFrame([(t, t) for t in expected], "doc_id string, text string")).collect()
    assert {r["doc_id"]: [h["label"] for h in r["hits"]] for r in found} == expected


def test_statistics_and_rules(spark, docs, empty):
    for r in quality_rules.text_statistics(docs).collect():
        text = TEXTS[r["doc_id"]] or ""
        words = text.encode().split()
        grams = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(len(w.decode()) for w in words), len(lines) - len(set(lines)), len(covered))
    rows = [(i, ("bad### " if i % 4 == 0 else "good ") * 3 + f"text number {i}", int(i % 4 != 0)) for i in range(400)]
    stats = quality_rules.text_statistics(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"))
    labelled = stats.join(spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int"), "doc_id")
    rules = quality_rules.learn_rules(labelled)
    assert all((r["rule"] > 0) == (r["quality"] == 0) for r in quality_rules.judge(labelled, rules).collect())
    assert quality_rules.learn_rules(labelled.limit(0)) == []


def test_languages(spark, docs, empty):
    # Made-up sentences from words of each language.
    words = {"en": "the of and is that with this from", "de": "der die und ist das mit nicht auf",
             "fr": "le la et est que dans pour une", "es": "el los y es que con para una"}
    rows = [(i * 4 + k, " ".join(w.split()[(i * j + k) % 8] for j in range(1, 20)), lang)
            for i in range(40) for k, (lang, w) in enumerate(words.items())]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(frame.where("doc_id % 5 != 0"))
    held = language_id.identify_languages(frame.where("doc_id % 5 = 0"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.95 * len(held)
    odd = {r["doc_id"]: r for r in language_id.identify_languages(docs, model).collect()}
    assert odd[0]["lang_pred"] == odd[2]["lang_pred"] == "und" and odd[5]["lang_pred"] in words
    assert language_id.identify_languages(docs, language_id.fit_languages(empty)).where("lang_pred != 'und'").count() == 0


def test_documents_stay_without_any_stated_language(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.with_language(spark, unlabelled, "").collect()
    assert {r["doc_id"] for r in kept} == {i for i, t in enumerate(TEXTS) if re.search("[a-z]", t or "")}
    assert all(r["lang"] is None for r in kept)


def test_stages_keep_columns_of_any_name(spark, docs):
    clashing = docs.withColumns({c: F.lit(f"own {c}") for c in ("score", "lang_pred", "copies", "_time", "taken", "document", "_letter", "_kept")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, clashing, "")
        assert kept.columns == clashing.columns
        rows = kept.collect()
        assert rows and all(r[c] == f"own {c}" for r in rows for c in clashing.columns[5:] + ["score"])


def test_stages_keep_the_right_documents(spark, docs):
    whole = {i for i, t in enumerate(TEXTS) if re.search("[a-z]", t or "", re.I)}
    stages = dict(corpus_pipeline.STAGES)
    kept = lambda name, rows: {r["doc_id"] for r in stages[name](spark, rows, "").collect()}
    assert kept("language", docs) == whole
    copies = {r["doc_id"]: r["kept"] for r in exact_dedup.find_duplicates(docs).collect()}
    assert kept("exact copies", docs) == {i for i, stays in copies.items() if stays}
    groups = {r["component_id"] for r in jaccard_join.link_documents(docs).collect()}
    assert kept("near copies", docs) == groups
    taken = {r["doc_id"]: r["copies"] for r in mix_sources(docs).collect()}
    mix = [r["doc_id"] for r in stages["source mix"](spark, docs, "").collect()]
    assert {i: mix.count(i) for i in taken} == taken


@pytest.mark.parametrize("n_terms", [30, 300])
def test_nearest_examples_equal_a_full_search(n_terms):
    import numpy as np

    # With few terms all are common; with many all are read in blocks.
    rng = np.random.default_rng(3)
    vectors = np.zeros((700, n_terms))
    for vector in vectors:
        terms = rng.choice(n_terms, rng.integers(1, 6), replace=False)
        vector[terms] = rng.random(len(terms)) + 0.1
    vectors[:, 0] += rng.random(700) < 0.5
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    row, term = np.nonzero(vectors)
    index = toxicity.BlockMaxIndex(row, term, vectors[row, term], len(vectors), n_terms)
    for query, begun in zip(vectors[:70], index.begun((np.flatnonzero(v), v[v > 0]) for v in vectors[:70]), strict=True):
        scores = vectors @ query
        rows, found = index.nearest(*begun, 10)
        assert set(rows) == set(np.flatnonzero((scores > 1e-9) & (scores >= np.sort(scores)[-10] - 1e-9)))
        assert np.allclose(found, scores[rows])


def test_rates_never_fall():
    import numpy as np

    ends, rates = toxicity.rising_rate(np.array([0.0, 0.2, 0.2, 0.5, 0.7, 1.0]), np.array([0, 1, 0, 0, 1, 1]),
                                       np.array([3.0, 1, 1, 2, 1, 1]))
    assert list(ends) == [0, 0, 0.2, 0.5, 0.7, 1] and list(rates) == [0, 0, 0.25, 0.25, 1, 1]


def test_toxicity(spark, docs, empty):
    # Made-up comments; one word marks the toxic ones.
    topic = lambda i: " ".join(hashlib.md5(f"{i} {k}".encode()).hexdigest().translate(str.maketrans("0123456789", "ghijklmnop")) for k in range(9))
    rows = [(i, f"comment on {topic(i)}" + (" you grobian" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame, frame.where("doc_id % 4 != 2"))
    scores = toxicity.score_toxicity(frame, model).join(frame.select("doc_id", "toxic"), "doc_id").collect()
    assert all((r["score"] >= 0.3) == bool(r["toxic"]) for r in scores)
    assert all(r["score"] < 0.3 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(frame, frame.limit(0))).where("score > 0").count() == 0
    # A made-up toxic text of words that no other has: its near copy must find it.
    rare = spark.createDataFrame([(1000, "vile zwark frimble dolt", 1), (1001, "zwark frimble dolt", None)], frame.schema)
    both = frame.union(rare)
    model = toxicity.fit_toxicity(both, both.where("toxic is not null and (doc_id >= 1000 or doc_id % 4 != 2)"))
    copy = toxicity.score_toxicity(rare.where("doc_id = 1001"), model).first()
    assert copy["evidence"][0]["doc_id"] == 1000 and copy["score"] >= 0.3
    # Weights count all documents, not only the examples.
    (word,), _ = next(model.vectors(pa.array(["grobian"])))
    assert model.idf[word] == pytest.approx(math.log(1 + 402 / 80))
