"""Line dedup, URL rules, phrase fingerprints and language ID against plain versions."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from featline.llm import language_id, url_filter
from featline.llm.jobs import SITE_RULES, WORD_RULES, held_out
from featline.llm.line_dedup import dedup_lines
from featline.llm.text_fingerprints import edited, fingerprint_edits, fingerprints, likeness
from featline.llm.url_filter import Rule, filter_urls


def plain_dedup(rows, min_words):
    """Mark every run of lines that appeared before, whatever its length; rows are (id, text), ids known and distinct."""
    first, out = {}, {}
    for i, text in sorted(rows):
        lines = text.split("\n")
        full = [(n, line.strip()) for n, line in enumerate(lines) if line.strip()]
        gone = set()
        for a in range(len(full)):
            words = 0
            for b in range(a, len(full)):
                words += len(full[b][1].split())
                if words >= min_words:
                    key = tuple(line for _, line in full[a : b + 1])
                    where = first.setdefault(key, (i, full[a][0], full[b][0]))
                    if where[0] != i or full[a][0] > where[2]:
                        gone |= set(range(full[a][0], full[b][0] + 1))
        # Blank lines between two removed runs go only if a run spans them.
        out[i] = ("\n".join(line for n, line in enumerate(lines) if n not in gone), len(gone))
    return out


def test_repeated_passages_go_and_all_else_stays(spark):
    rng = random.Random(9)
    lines = ["a b c", "d", "e f", " e f\t", "", "g h i j k l", "m n", "o p q", "r"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for i in range(120)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, runs string, first int")
    found = dedup_lines(docs, min_words=7)
    assert found.columns == [*docs.columns, "removed_lines"]
    assert {r.doc_id: (r.text, r.removed_lines) for r in found.collect()} == plain_dedup(rows, 7)


def test_repeated_passages_go_to_their_last_line(spark):
    long, other, short = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("x", 60), ("y", 55), ("z", 10)))
    texts = [f"{long}\n{short}\n{other}\n\n{long}", f"a\n{long}\n{short}\nb", f"{short}\n{other}\n\n\n{long}\nc", f"{long}\n\n{other}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in dedup_lines(docs).collect()}
    assert found == plain_dedup(list(enumerate(texts)), 50)
    assert found[1] == ("a\nb", 2) and found[2] == ("c", 5) and found[3] == ("", 2)


def test_line_dedup_of_odd_rows(spark):
    passage = "\n".join(f"line {i} has five words" for i in range(12))
    # Made-up rows: a null id and null texts, a repeated row, one long passage inside another text.
    rows = [(2, passage), (2, passage), (None, "own\n" + passage), (3, "before\n" + passage + "\n\nafter"), (4, None), (5, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.text, r.removed_lines) for r in dedup_lines(docs).collect())
    assert found == Counter(
        [(2, passage, 0)] * 2 + [(None, "own", 12), (3, "before\n\nafter", 12), (4, None, 0), (5, "", 0), (None, None, 0)]
    )
    assert dedup_lines(docs.limit(0)).count() == 0


URLS = [
    ("http://a.EXAMPLE.org/es/1", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("https://example.org/en/17?x=/y", "example.org", "/en/17", "example.org/en/1", "block"),
    ("https://example.org/en/2#t", "example.org", "/en/2", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://x.com/fr/?q", "x.com", "/fr/", "com/fr/", "allow"),
    ("http://x.com/de/", "x.com", "/de/", "com/de/", "block"),
    ("http://x.com/FR/", "x.com", "/FR/", None, "allow"),
    ("http://casino-x.com/fr/", "casino-x.com", "/fr/", "com/fr/", "allow"),
    ("http://free.bets.net", "free.bets.net", "", None, "block"),
    ("http://alphabets.net/", "alphabets.net", "/", None, "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?a=http://b.com/de/", "example.org", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("at_once", [100_000, 2])
def test_url_verdicts(spark, monkeypatch, at_once):
    monkeypatch.setattr(url_filter, "RULES_AT_ONCE", at_once)
    pages = spark.createDataFrame([(u[0], "x") for u in URLS * 2], "url string, host string")
    found = filter_urls(pages, SITE_RULES + WORD_RULES).collect()
    got = [(r.url, r.judged.host, r.judged.path, r.judged.rule if r.judged["rank"] == 1 else None, r.judged.verdict) for r in found]
    assert Counter(got) == Counter(URLS * 2)
    assert filter_urls(pages.limit(0), SITE_RULES).count() == 0


def test_index_misses_no_rule(spark):
    import re

    rng = random.Random(10)
    parts = ["ab", "c", "1", ".", "-", "/", "*", "^", "x"]
    rules = [Rule(f"{i:03d}", rng.choice(["", "|", "||"]) + "".join(rng.choices(parts, k=rng.randint(1, 5))), "block") for i in range(120)]
    hosts = ["".join(rng.choices(["ab", "c", "1", ".", "-", "x"], k=4)) + "/" + "".join(rng.choices(["ab", "c", "/", "1", "x-"], k=4)) for _ in range(300)]
    pages = spark.createDataFrame([("http://" + h,) for h in hosts], "url string")
    want = {"http://" + h: max((r.name for r in rules if re.match(r.regex(), h)), default=None) for h in hosts}
    assert {r.url: r.judged.rule for r in filter_urls(pages, rules).collect()} == want


def test_every_text_meets_the_next(spark):
    rng = random.Random(11)
    rows = [(3 * i, "".join(rng.choices("abcdé 🙂", k=rng.randint(0, 300)))) for i in range(150)] + [(1, None), (2, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, part string").repartition(5)
    found = {r.id: r for r in fingerprint_edits(docs).collect()}
    order = sorted((i, t or "") for i, t in rows)
    assert sorted(found) == [i for i, _ in order]
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        changed = edited(text, following)
        own, other, after = (fingerprints([t]) for t in (text, changed, following))
        r = found[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (own.tobytes().hex(), other.tobytes().hex())
        assert (r.near_edited, r.near_next) == (likeness(own, other)[0], likeness(own, after)[0])
    assert fingerprint_edits(docs.limit(0)).count() == 0
    alone = fingerprint_edits(spark.createDataFrame([(1, "a b c")], "doc_id long, text string")).first()
    assert alone.edited_sha256 == hashlib.sha256(b"a ba ").hexdigest()


def test_edited_text_takes_all_of_a_short_one():
    assert edited("abcdefg", "12") == "abcd12" and edited("abcdefg", "12345") == "abcd123" and edited("", "x") == ""


def test_shared_passages_share_signatures_at_any_offset():
    rng = random.Random(12)
    text = "".join(rng.choices("abcdefgh ", k=4000))
    shifted, other = "xyz" + text[:2000] + "?" + text[2000:], "".join(rng.choices("abcdefgh ", k=4000))
    prints = fingerprints([text, shifted, other, "a" * 3000, "a" * 3000])
    near = likeness(np.repeat(prints[:1], 2, axis=0), prints[1:3])
    assert near[0] > 0.9 and near[1] < 0.1 and (prints[3] == prints[4]).all()


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language_id.train(docs.where(~held_out()))
    found = language_id.identify(docs.where(held_out()), model).select("lang", "language.*").toDF("want", "lang", "share", "languages")
    right = found.where("want = lang").count()
    assert right >= 0.95 * found.count()
    assert found.where("share < 0 or share > 1 or not array_contains(languages, lang)").count() == 0


def test_languages_do_not_depend_on_other_documents():
    rng = np.random.default_rng(38)
    # Made-up likelihoods: in the first text a second and third language gain nothing, but all five do.
    first = -rng.integers(0, 12, (int(rng.integers(6, 40)), 5)).astype(np.float32)
    mixed = np.where(np.arange(50)[:, None] % 5 == np.arange(5), 0, -30).astype(np.float32)
    alone = language_id.choose_languages(first, np.array([len(first)]))
    both = language_id.choose_languages(np.concatenate([first, mixed]), np.array([len(first), 50]))
    assert np.allclose(alone[0], both[0]) and (alone > 0).all()


def test_mixtures_and_texts_without_language(spark):
    words = {"aa": "lorem ipsum dolor sit amet", "bb": "xyzzy quux wyvern jukebox"}
    # Made-up texts in two invented languages.
    rows = [(lang, " ".join(random.Random(i).choices(text.split(), k=200))) for i in range(6) for lang, text in words.items()]
    docs = spark.createDataFrame([*rows, (None, "zz"), ("cc", None)], "lang string, text string")
    model = language_id.train(docs)
    assert model.languages == ("aa", "bb")
    texts = [rows[0][1], rows[1][1], rows[0][1] + " " + rows[1][1][: len(rows[0][1]) // 2], None, "", "12 !?"]
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    found = [r.language for r in language_id.identify(odd, model).orderBy("id").collect()]
    assert [r.lang for r in found] == ["aa", "bb", "aa", "und", "und", "und"]
    assert found[2].languages == ["aa", "bb"] and 0.55 < found[2].share < 0.8
    unknown = language_id.identify(odd, language_id.train(docs.limit(0)))
    assert {r.language.lang for r in unknown.collect()} == {"und"}
    assert language_id.identify(odd.limit(0), model).count() == 0
