"""Fill-in-middle and SimHash groups against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from hostlens.llm import middle_filling, simhash_dedup

WORDS = [f"w{k}" for k in range(300)]
TEXTS = [None, "", " \t\n", "one", "One", "a b", "a  b\n", "née Ünal 1-2", "x" * 3000, "holds <S> itself", "<", "a<b>c",
         " ".join(WORDS), " ".join(WORDS) + " end", " ".join(WORDS[:299]) + " other", " ".join(WORDS[150:]), "漢字 and\x00more",
         "ends with <", "P> starts"] + [f"text {k} " * (k % 7 + 1) for k in range(60)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, output string, bits string")


def test_middle_filling(docs):
    got = {r["doc_id"]: r for r in middle_filling.restore_texts(middle_filling.fill_in_middle(docs)).collect()}
    whole = {r["doc_id"]: r["output"] for r in middle_filling.fill_in_middle(docs).collect()}
    forms = set()
    for i, text in enumerate(t or "" for t in TEXTS):
        tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digits = hashlib.sha256(f"1:{i}".encode()).hexdigest()
        h = [int(digits[k:k + 8], 16) for k in range(0, 32, 8)]
        n = len(tokens)
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        p, m, s = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            form, output, lengths = "plain", text, (None, None)
        elif h[3] % 100 < 20:
            form, output, lengths = "spm", f"<S>{s}<P>{p}<M>{m}", (len(p), len(m))
        else:
            form, output, lengths = "psm", f"<P>{p}<S>{s}<M>{m}", (len(p), len(m))
        forms.add(form)
        row = got[i]
        assert (row["n"], row["form"], (row["prefix_chars"], row["middle_chars"])) == (n, form, lengths)
        assert whole[i] == output and row["text"] == text
        assert row["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
    assert forms == {"plain", "psm", "spm"}
    assert middle_filling.restore_texts(middle_filling.fill_in_middle(docs.limit(0))).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    width = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + width]), 42) for k in range(len(words) - width + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(values, radius):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("radius", [3, 0])
def test_simhash_groups(docs, radius):
    values = [plain_fingerprint(t) for t in TEXTS]
    expected = {(i, f"{v:016x}", g) for i, (v, g) in enumerate(zip(values, grouped(values, radius)))}
    assert {tuple(r) for r in simhash_dedup.group_documents(docs, radius=radius).collect()} == expected
    assert simhash_dedup.group_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile_size", [8192, 5])
def test_close_fingerprints_in_any_tiles(spark, tile_size):
    """Made-up fingerprints: chains of small changes, and some that stand alone."""
    rng, values = random.Random(3), []
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 8])):
            values.append(value)
            for bit in rng.sample(range(64), rng.choice([1, 3, 4])):
                value ^= 1 << bit
    values = list(dict.fromkeys(values))
    rows = [(int(np.uint64(v).astype(np.int64)), i) for i, v in enumerate(values)]
    links = simhash_dedup.fingerprint_links(spark.createDataFrame(rows, "bits long, head long"), tile_size=tile_size)
    group = list(range(len(values)))
    for a, b in links.collect():
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert group == grouped(values, 3)
