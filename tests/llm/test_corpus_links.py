"""Near-duplicate operators against comparisons of all pairs."""

import random

import numpy as np
import pytest

from featline.llm import embedding_dups, simhash
from featline.llm.components import connected_components


def groups_of(nodes, links):
    """Smallest member of each node's group, by plain union-find."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 30)] + [(7, 7)]
    links += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = groups_of({x for link in links for x in link}, links)
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in want.items() if n != c}


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("crowd", [2000, 1])
def test_fingerprint_links_connect_what_all_pairs_do(spark, crowd):
    rng = random.Random(2)
    fps = {0, (1 << 64) - 1}
    for _ in range(12):
        fp = rng.getrandbits(64)
        for _ in range(8):
            fps.add(fp)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                fp ^= 1 << bit
    signed = [int(x) for x in np.array(sorted(fps), np.uint64).view(np.int64)]
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    found = {tuple(sorted(r)) for r in simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fp long"), 3, crowd).collect()}
    assert found <= set(pairs)
    assert groups_of(signed, found) == groups_of(signed, pairs)


def test_simhash_groups_and_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(300))
    # Made-up rows: copies with other case and spacing, repeated rows, null and empty texts and ids.
    rows = [(9, base), (4, base.upper().replace(" ", "\n ")), (5, base + " end"), (5, base + " end"), (7, None), (8, ""), (None, " \t"), (1, "one two"), (2, "Two one")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, fp int")
    found = [(r.id, r.fp, r.component, r.kept) for r in simhash.near_duplicates(docs).collect()]
    fps = {i: simhash.fingerprint(t) for i, t in rows}
    links = [(a, b) for a in fps for b in fps if a and b and (fps[a] ^ fps[b]).bit_count() <= 3]
    want = groups_of([i for i in fps if i], links)
    assert {i: c for i, _, c, _ in found if i} == want and want[9] == 4 and want[8] == 7
    assert [c for i, _, c, _ in found if i is None] == [7]
    assert sorted(i for i, _, _, kept in found if kept) == sorted(i for i, _ in rows if i and want[i] == i)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_of_long_text_in_chunks(monkeypatch):
    text = " ".join(str(i) for i in range(1000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "CHUNK", 7)
    assert simhash.fingerprint(text) == whole


@pytest.mark.parametrize("cell, block", [(4096, 2048), (12, 9)])
def test_vector_links_match_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(embedding_dups, "CELL", cell)
    monkeypatch.setattr(embedding_dups, "BLOCK", block)
    rng = np.random.default_rng(3)
    rows = []
    for i in range(160):
        near = rows and rng.random() < 0.6
        v = np.array(rows[rng.integers(len(rows))][1]) + rng.normal(0, 0.06, 8) if near else rng.normal(size=8)
        rows.append((i, [float(np.float32(x)) for x in v], int(rng.integers(3))))
    good = len(rows)
    # Made-up odd rows: a copy, a scaled copy, and vectors that can't be compared.
    rows += [(160, rows[3][1], rows[3][2]), (161, [2 * x for x in rows[3][1]], rows[3][2])]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, rows[3][1], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[: good + 2]}
    label = {i: x for i, _, x in rows}
    links = [(a, b) for a in unit for b in unit if a != b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    want = groups_of([i for i, _, _ in rows], links)
    found = {r.id: (r.n_links, r.component, r.kept) for r in embedding_dups.near_duplicates(vectors).collect()}
    assert found == {i: (sum(a == i for a, _ in links), want[i], want[i] == i) for i in want}
    assert len(links) > 50
    assert embedding_dups.near_duplicates(vectors.limit(0)).count() == 0
