"""Token counts and packing against the tokenizer libraries, and by putting the ids together again."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from featline.llm.packing import best_fit, fix_dominant, pack_documents, plan_sequences
from featline.llm.token_counts import token_counts
from featline.llm.tokenizer import TokenizerFile

TEXTS = ["", "Hello  world", "a\n <|endoftext|> b", " x ", "it's\t\n  él, 東京 🙂!", "  ", "a" * 5000, "naïve café\r\n\r\n" * 300, "Ünder ﬁ ß ​ x"]


def file(name):
    return TokenizerFile.read(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_ids(texts, name="byte_bpe_50k.json"):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [model.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_librarys_ids(name):
    encoder, rng = file(name).encoder(), random.Random(4)
    alphabet = "ab'stlé \n\t.,1٣中🙂 "
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(3000)]
    assert [encoder.ids(t).tolist() for t in texts] == reference_ids(texts, name)


@pytest.mark.parametrize("text", ["a" + " " * 1_000_001 + "b", "\n" * 3_000_000], ids=["spaces", "line feeds"])
def test_very_long_white_space_gives_the_librarys_ids(text):
    assert file("byte_bpe_50k.json").encoder().ids(text).tolist() == reference_ids([text])[0]


def test_counts_come_from_the_cache(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(1, TEXTS[1]), (None, TEXTS[1]), (50, None)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_tokens int")
    cache = f"file://{tmp_path}/cache"
    want = Counter((i, len((t or "").encode()), len(ids)) for (i, t), ids in zip(rows, reference_ids([t for _, t in rows])))
    for _ in range(2):
        assert Counter(map(tuple, token_counts(docs, file("byte_bpe_50k.json"), cache).collect())) == want
        assert spark.read.parquet(cache).count() == len(TEXTS)
    token_counts(docs, file("piece_bpe_32k.model"), cache).count()
    assert spark.read.parquet(cache).count() == 2 * len(TEXTS)
    assert token_counts(docs.limit(0), file("byte_bpe_50k.json"), f"file://{tmp_path}/none").count() == 0


def test_packed_pieces_give_back_the_documents(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(1, TEXTS[1]), (None, "z"), (50, None)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, part int").repartition(3)
    found = pack_documents(docs, file("byte_bpe_50k.json"), 2, capacity=64).collect()
    want = Counter()
    for (i, _), ids in zip(rows, reference_ids([t for _, t in rows])):
        ids = np.array([*ids, 2], "<u4")
        first = len(ids) % 64 or 64
        for n, a in enumerate([0, *range(first, len(ids), 64)]):
            piece = ids[a : first if n == 0 else a + 64]
            want[(i, n, a, len(piece), zlib.crc32(piece.tobytes()))] += 1
    assert Counter((r.id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == want
    places = defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    for spans in places.values():
        ends = list(itertools.accumulate((n for _, n in sorted(spans)), initial=0))
        assert [o for o, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 64
    assert pack_documents(docs.limit(0), file("byte_bpe_50k.json"), 2).count() == 0


def fewest_sequences(pieces, capacity):
    """Optimal number of sequences by trying all ways to place the pieces."""
    best = len(pieces)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= pieces[i]}.values():
            place(i + 1, rooms[:k] + [rooms[k] - pieces[i]] + rooms[k + 1 :])
        place(i + 1, rooms + [capacity - pieces[i]])

    place(0, [])
    return best


def test_dominant_sets_keep_an_optimal_packing():
    rng = random.Random(5)
    for _ in range(300):
        capacity = rng.choice([10, 20, 31])
        pieces = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 9))), reverse=True)
        left = Counter(pieces)
        fixed = fix_dominant(left, capacity)
        rest = sorted(left.elements(), reverse=True)
        assert sum(n for _, n in fixed) + fewest_sequences(rest, capacity) == fewest_sequences(pieces, capacity)


def test_plan_holds_every_piece_and_is_nearly_full():
    rng = random.Random(6)
    counts = Counter(min(1024, int(rng.lognormvariate(5.5, 1.2)) + 1) for _ in range(20000))
    kinds = plan_sequences(counts, 1024)
    held = Counter()
    for pattern, n in kinds:
        assert sum(x * k for x, k in pattern.items()) <= 1024
        held.update({x: k * n for x, k in pattern.items()})
    assert held == counts
    total = sum(x * n for x, n in counts.items())
    assert sum(n for _, n in kinds) <= 1.002 * total / 1024 + 1
    assert best_fit(Counter(), 8) == []
