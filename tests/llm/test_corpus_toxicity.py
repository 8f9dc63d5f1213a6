"""Toxicity: term search against plain edit distances, contexts, and accuracy on held-out rows.

All documents and their insults are made up for the test.
"""

import random

import numpy as np
import pytest

from featline.llm.toxicity import Lexicon, judge, score, train

INSULTS = ["moron", "idiot", "pathetic", "worthless"]
PLAIN = "the river runs past our old mill and boats carry grain to town where people trade bread for salt idioms".split()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_search_finds_every_term_within_one_edit():
    rng = random.Random(1)

    def word(low, high):
        return "".join(rng.choices("abc", k=rng.randint(low, high)))

    for _ in range(200):
        terms = sorted({word(4, 9) for _ in range(40)})
        lexicon = Lexicon(terms, [True] * len(terms))
        for w in [word(2, 11) for _ in range(30)]:
            near = tuple((i, 1) for i, t in enumerate(terms) if distance(w, t) == 1)
            assert lexicon.find(w) == (((terms.index(w), 0),) if w in terms else near)


def test_known_words_and_weak_terms_are_not_taken_for_misspellings():
    lexicon = Lexicon(["loser", "scrap"], [True, False], frozenset(["closer"]))
    assert lexicon.find("closer") == () and lexicon.find("scra") == ()
    assert lexicon.find("looser") == ((0, 1),) and lexicon.find("scrap") == ((1, 0),)
    assert lexicon.find("x" * 1_000_000) == lexicon.find("") == ()


def test_quotation_weighs_less_than_abuse():
    lexicon, weights = Lexicon(["idiot"], [True]), np.array([4.0])

    def weight(text):
        return judge(text, lexicon, weights)[0][1]

    assert weight("the word “idiot” comes from greek") < weight("she wrote of an idiot") < weight("what an idiot") < weight("you idiot")
    assert weight('a dull "idiot" sign') < weight("what an idiot") and 0 < weight("what an idiott") < weight("what an idiot")
    assert weight(None) == weight("") == weight("nothing here") == 0


def made_up_rows(n=900):
    rng, rows = random.Random(2), []
    for i in range(n):
        words, toxic = rng.choices(PLAIN, k=rng.randint(3, 60)), int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_documents_are_judged_right(spark):
    rows = made_up_rows()
    odd = [(None, "you idiot moron", None), (5000, None, None), (5001, "", None), (5002, "You PATHETIK worthles idiiot", None), (3, rows[3][1], 0)]
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t, _ in rows + odd], "doc_id long, text string, row string, measured int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(None, 1), (4, None), (5, 1)], "doc_id long, toxic int")
    model = train(docs, labels)
    assert set(INSULTS) <= set(model.terms)
    found = score(docs, model).collect()
    assert len(found) == len(rows) + len(odd) and all(r.row == "kept" and r.measured == 7 for r in found)
    got = {r.doc_id: r.toxicity.score for r in found}
    truth = {i: y for i, _, y in rows if i % 3 == 0}
    assert np.mean([(got[i] >= 0.5) == y for i, y in truth.items()]) > 0.97
    assert got[None] > 0.5 and got[5002] > 0.5 and got[5000] == got[5001] < 0.5


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(1, 1)]])
def test_without_both_kinds_of_labels_all_texts_score_alike(spark, marks):
    docs = spark.createDataFrame([(1, "you idiot"), (2, None)], "doc_id long, text string")
    model = train(docs, spark.createDataFrame(marks, "doc_id long, toxic int"))
    assert len({r.toxicity.score for r in score(docs, model).collect()}) == 1
    assert score(docs.limit(0), model).count() == 0
