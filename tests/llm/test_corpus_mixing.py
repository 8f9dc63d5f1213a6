"""Mixing and sharding against plain versions and exact counts."""

import random
from collections import Counter, defaultdict
from zlib import crc32

from featline.llm.mixing import mix_sources
from featline.llm.sharding import communication_matrix, hypergeometric, shard_documents


def plain_targets(sizes, most=3.0):
    """Reshare what sources can't take, round after round."""
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    total, full = sum(sizes.values()), {}
    while True:
        left = total - sum(full.values())
        sharing = sum(w for s, w in weight.items() if s not in full)
        over = {s: most * sizes[s] for s in sizes if s not in full and left * weight[s] / sharing > most * sizes[s]}
        if not over:
            return full | {s: left * weight[s] / sharing for s in sizes if s not in full}
        full |= over


def test_mixture_meets_its_targets(spark):
    rng = random.Random(7)
    sources = ["a"] * 60 + ["B"] * 20 + ["é", "z", "zz"] * 5 + [None] * 8 + ["tiny"]
    rows = [(i, s, " \t".join(["w"] * rng.choice([1, 5, 40]))) for i, s in enumerate(sources)]
    rows += [rows[0], rows[0], (500, "a", None), (501, "a", ""), (None, "a", "x y")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, size int")
    found = mix_sources(docs).collect()
    assert Counter((r.id, r.source, r["size"]) for r in found) == Counter((i, s, len((t or "").split())) for i, s, t in rows)
    sizes = Counter()
    for _, s, t in rows:
        sizes[s] += len((t or "").split())
    want, taken = plain_targets(sizes), Counter()
    for r in found:
        assert abs(r.target - want[r.source]) < 1e-6 and r.source_size == sizes[r.source]
        assert r.taken == r.copies * r["size"] and r.copies <= 3
        assert r.copies in (r.target // r.source_size, r.target // r.source_size + 1)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 20 for s in sizes)  # half the longest text
    again = mix_sources(docs.repartition(5)).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again))
    assert mix_sources(docs.limit(0)).count() == 0


def test_a_long_document_does_not_end_the_draw(spark):
    sizes = [40] + [1] * 60, [35, 30] + [7] * 5
    rows = [(100 * s + i, f"s{s:02}", " ".join(["w"] * n)) for s in range(24) for i, n in enumerate(sizes[s // 12])]
    found = defaultdict(list)
    for r in mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect():
        found[r.source].append(r)
    assert len(found) == 24
    for docs in found.values():
        target, whole = docs[0].target, docs[0].target // docs[0].source_size
        shortest = min(r["size"] for r in docs if r.copies == whole)
        assert abs(sum(r.taken for r in docs) - target) <= shortest / 2


def test_better_documents_are_drawn_more_often(spark):
    from pyspark.sql import functions as F

    docs = spark.range(4000).selectExpr("id doc_id", "if(id % 2 = 0, 'a', 'b') source", "'w' text", "id % 4 < 2 good")
    found = mix_sources(docs, (1.0, 3.0), quality=F.when(F.col("good"), 4.0).otherwise(1.0))
    drawn = Counter(r.id % 4 < 2 for r in found.where("source = 'a' and copies = 1").collect())
    assert drawn[True] + drawn[False] == 1000 and drawn[True] > 1.5 * drawn[False]


def test_draws_are_random_at_the_lowest_quality(spark):
    from pyspark.sql import functions as F

    docs = spark.range(4000).selectExpr("id doc_id", "if(id % 2 = 0, 'a', 'b') source", "'w' text")
    found = mix_sources(docs, (1.0, 3.0), quality=F.lit(0.01))
    drawn = found.where("source = 'a' and copies = 1")
    assert drawn.count() == 1000 and 400 < drawn.where("id < 2000").count() < 600


def test_shards_are_even_and_without_gaps(spark):
    rows = [(i, f"text {i}é") for i in range(997)] + [(3, "text 3é"), (None, "x"), (9000, None), (9001, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, shard int").repartition(7)
    found = shard_documents(docs, 40, seed=1).collect()
    assert Counter((r.id, r["size"]) for r in found) == Counter((i, len((t or "").encode()) + 16) for i, t in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(40)) and {len(s) for s in slots.values()} <= {25, 26}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(docs.limit(0), 40).count() == 0
    assert sorted(r.slot for r in shard_documents(docs.limit(2), 5).collect()) == [0, 0]


def test_shards_hold_whole_documents(spark):
    rows = [(i % 50, f"line {i % 70}\n" * (i % 9)) for i in range(300)] + [(None, "x"), (7, None), (7, None), (8, "")]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 4).collect()
    assert Counter((r.id, r.text) for r in placed) == Counter(rows)
    assert all(r.text_crc32 == crc32((r.text or "").encode()) for r in placed)
    assert len({(r.shard, r.slot) for r in placed}) == len(rows)


def test_matrix_rows_and_columns_add_up():
    counts = {0: 50, 1: 0, 4: 333, 9: 7}
    matrix = communication_matrix(counts, 8, random.Random(1))
    assert {b: sum(row) for b, row in matrix.items()} == counts
    assert {sum(column) for column in zip(*matrix.values())} <= {48, 49}


def test_hypergeometric_draws_follow_their_law():
    from math import comb

    rng, n = random.Random(8), 20000
    for draws, good, bad in ((5, 6, 9), (7, 2, 6), (3, 3, 0), (0, 4, 4)):
        seen = Counter(hypergeometric(draws, good, bad, rng) for _ in range(n))
        for k in range(draws + 1):
            p = comb(good, k) * comb(bad, draws - k) / comb(good + bad, draws) if k <= good and draws - k <= bad else 0
            assert abs(seen[k] / n - p) < 0.015
    big = [hypergeometric(10**8, 10**8, 3 * 10**8, rng) for _ in range(50)]
    assert all(abs(x - 25 * 10**6) < 50_000 for x in big) and len(set(big)) > 40
