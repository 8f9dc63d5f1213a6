"""Token alignment against a plain version that encodes whole texts and compares bytes."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np

from featline.llm.token_alignment import Aligner, align_tokens, frequent_pairs
from featline.llm.tokenizer import TokenizerFile, byte_of_character

TEXTS = [
    "", " ", "  ", "word ", "Hello  world", "a\n <|endoftext|> <s> b", "it's\t\n  él, 東京 🙂! 𐍈𐍈", "naïve café\r\n\r\n" * 30,
    "Ünder ﬁ ß ​ x", "a ▁ b", "x" * 500 + " " * 700 + "y", "  a b \x1c c", "é ́x", "\x00 a", "🙂🙂 🙂",
]


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [TokenizerFile.read(os.path.join(folder, n)) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts):
    """Groups of every text from whole encodings, then links and counts by brute force."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_file, b_file = files()
    a_model, b_model = Tokenizer.from_buffer(a_file.data), sentencepiece.SentencePieceProcessor(model_proto=b_file.data)
    a_model.encode_special_tokens = True
    octet, found = byte_of_character(), []
    for text in texts:
        e = a_model.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(octet[c] for c in t)) for i, t in zip(e.ids, e.tokens)]
        b = []
        for i in b_model.encode(text or ""):
            p = b_model.id_to_piece(i)
            b.append((i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()))
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(t for _, t in x) != whole for x in (a, b)):
            found.append([])
            continue
        ends = [np.cumsum([len(t) for _, t in x]).tolist() for x in (a, b)]
        both, groups = sorted(set(ends[0]) & set(ends[1])), []
        for low, high in zip([0, *both], both):
            groups.append([[i for (i, _), end in zip(x, e) if low < end <= high] for x, e in zip((a, b), ends)])
        found.append(groups)
    links = [Counter((x, y) for g in groups for x in g[0] for y in g[1]) for groups in found]
    count = Counter(pair for one in links for pair in one)
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    rows = []
    for groups, one in zip(found, links):
        text = ";".join("|".join(",".join(map(str, x)) for x in g) for g in groups)
        rows.append((
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(one.values()),
            sum(n for p, n in one.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in one.items()),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return rows


def test_alignment_equals_the_plain_version(spark, monkeypatch):
    rng = random.Random(3)
    words = ["the", "naïve", "東京", "🙂", "don't", "a", "1,000", "\n", "\t", "", " ", "Straße", "é", "<s>", "𐍈x", "."]
    texts = TEXTS + [None, TEXTS[4]] + ["".join(rng.choice(words) + rng.choice([" ", " ", ""]) for _ in range(rng.randint(1, 30))) for _ in range(300)]
    rows = [(None if i == 3 else i // 2, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3)
    want = Counter((i, *r) for (i, _, _), r in zip(rows, plain_alignment(texts)))
    columns = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(map(tuple, align_tokens(docs, *files()).select(columns).collect())) == want
    # The same when few pairs, or none, are held by every task.
    for most in (0, 40):
        monkeypatch.setattr("featline.llm.token_alignment.frequent_pairs", lambda counts: frequent_pairs(counts, most))
        assert Counter(map(tuple, align_tokens(docs, *files()).select(columns).collect())) == want
    assert align_tokens(docs.limit(0), *files()).count() == 0


def test_long_texts_and_a_full_cache_change_nothing(monkeypatch):
    text = " ".join(f"word{i} naïve 🙂" for i in range(300)) + " " * 100_000
    whole = Aligner(*files()).document(text)
    monkeypatch.setattr("featline.llm.token_alignment.BLOCK", 50)
    monkeypatch.setattr("featline.llm.token_alignment.CACHED", 10)
    cut = Aligner(*files()).document(text)
    assert cut[:5] == whole[:5] and all((x == y).all() for x, y in zip(cut[5:], whole[5:]))


def test_memory_does_not_grow_with_the_words_seen():
    aligner = Aligner(*files())
    aligner.document("warm up")
    held = []
    for part in range(2):
        tracemalloc.start()
        for i in range(60):
            aligner.document(" ".join(f"w{part}x{i}y{n}" for n in range(1000)))
        held.append(tracemalloc.get_traced_memory()[0])
        tracemalloc.stop()
    assert max(held) < 1_000_000
