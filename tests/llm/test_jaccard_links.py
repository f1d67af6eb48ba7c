"""Links derived from similar sets, and skipped index blocks, against comparing everything."""

from __future__ import annotations

import random

import pytest

from hostlens.llm import jaccard_join

WORDS = [f"w{i}" for i in range(400)]


def family(rng, members, changes):
    """Made-up texts that each differ from one text in a few words, some of them far from each other."""
    base = rng.choices(WORDS, k=120)
    texts = []
    for _ in range(members):
        words = list(base)
        for _ in range(rng.randrange(changes)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words[rng.randrange(3):]))
    return texts


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [t for _ in range(12) for t in family(rng, 14, 14)] + ["", "one two", "one two"]


def sets_of(texts, width):
    for text in texts:
        w = text.split()
        yield {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())


def similar(a, b, percent):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def test_derived_links_equal_compared_ones(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets, n = list(sets_of(texts, 3)), len(texts) - 3
    pairs = lambda rows: spark.createDataFrame(rows, "a long, b long")
    # Every text of a family against its first one.
    stars = jaccard_join.compare(pairs([(i, i - i % 14) for i in range(n) if i % 14]), docs, 3, 60)
    inside = [(i, j) for i in range(n) for j in range(i) if i // 14 == j // 14 and i % 14 and j % 14]
    found = jaccard_join.derive_links(pairs(inside + [(n, 5), (n + 1, n + 2)]), stars, docs, 3, 75)
    expected = {(i, j) for i, j in inside if similar(sets[i], sets[j], 75)} | {(n + 1, n + 2)}
    assert 0 < len(expected) < len(inside)
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("percent, repeat", [(90, False), (70, False), (70, True)])
def test_groups_equal_comparing_all(spark, texts, monkeypatch, percent, repeat):
    monkeypatch.setattr(jaccard_join, "LIST_BLOCK", 5)
    # With repeated identifiers, a document has the links of both its texts.
    ids = [i // 2 if repeat and i % 7 == 1 and i < 60 else i for i in range(len(texts))]
    sets, group = list(sets_of(texts, 3)), {i: i for i in ids}
    for i, a in enumerate(sets):
        for j in range(i):
            if similar(a, sets[j], percent):
                low, high = sorted((group[ids[i]], group[ids[j]]))
                group = {k: low if g == high else g for k, g in group.items()}
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(3)
    found = {(r["doc_id"], r["component_id"]) for r in jaccard_join.link_documents(docs, 3, percent).collect()}
    assert found == set(group.items())
