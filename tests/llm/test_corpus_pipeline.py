"""The corpus pipeline on made-up documents, with odd rows among them."""

from collections import Counter

import corpus_pipeline

from featline.llm.mixing import mix_sources
from featline.llm.storage import stored


def test_stages_keep_columns_and_take_effect(spark):
    words = [f"word{i} other{i} third{i}" for i in range(400)]
    texts = {i: " ".join(words[10 * i % 400 :] + words[: 10 * i % 400 + 5 * i]) for i in range(20)}
    passage = "\n" + " ".join(f"shared{i}" for i in range(60)) + "\n"
    rows = [(i, t + passage, "en", f"s{i % 3}", None) for i, t in texts.items()]
    rows += [(100, rows[0][1], "en", "s1", 5), (3, rows[3][1], "en", "s0", 5), (101, None, None, None, None), (102, "", "en", None, 0), (None, "1 2", None, "s1", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        seen[name] = docs = stored(stage(spark, docs, ""), name)
        if name != "packing":
            assert docs.schema == seen["language"].schema and docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in seen["language"].collect()} == {*range(20), 100}
    assert seen["line_dedup"].where("text like '%shared%'").select("doc_id").distinct().count() == 1
    assert seen["near_duplicates"].count() == seen["near_duplicates"].select("doc_id").distinct().count()
    assert seen["packing"].count() >= seen["mixing"].count() > 0


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), name)
    assert docs.count() == 0


def test_extra_columns_of_any_name_stay_as_they_are(spark):
    names = ["id", "copies", "rows", "from", "key", "hash", "row", "nth", "language", "removed", "text_hash"]
    texts = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(12)]
    rows = [(i, t, "en", f"s{i % 3}", len(t), *[f"{i}{n}" for n in names]) for i, t in enumerate(texts)]
    kinds = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame(rows, kinds)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), name)
        assert set(map(tuple, docs.collect())) <= set(rows) and docs.count()


def test_repeated_rows_share_their_copies(spark):
    rows = [(1, "a b c", "en", "s0", n) for n in range(4)] + [(i, "d e", "en", f"s{i % 3}", 0) for i in range(2, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = Counter(map(tuple, corpus_pipeline.mixed_sources(spark, docs, "").collect()))
    want = Counter()
    for r in mix_sources(docs).collect():
        want[r.id] += r.copies
    got = Counter()
    for row, n in found.items():
        got[row[0]] += n
    assert got == +want and max(found.values()) <= 3


def test_documents_without_labels_are_kept(spark):
    rows = [(1, "some words", None), (2, "1 é", None), (3, "12 !?", None), (4, "", None), (5, None, "en"), (None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, None}
