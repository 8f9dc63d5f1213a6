"""Toxicity of documents, from a learned lexicon that also catches misspelled terms.

Words that mark toxic documents are learned from labelled ones and put into a trie.  A
document's word is read as a Levenshtein automaton, which accepts all spellings within
one edit, and intersected with the trie; so one walk finds every term that the word may
stand for.  The words around a match then tell abuse from quotation.  What a document's
matches weigh in all is turned into a probability by logistic regression.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featline.llm.storage import stored

MOST_LABELLED = 200_000  # about as many labelled documents are learned from; more are sampled by id
MOST_TERMS = 4096
MOST_INNOCENT = 1 << 16  # known words that resemble a term
FOLDS = 5
PRIOR = 5.0  # documents' worth of doubt about each word
LEAST_WEIGHT = 2.0
FIRM_WEIGHT = 2.5  # of terms whose misspellings count too
SHORTEST = 4  # letters of such terms
REMEMBERED = 1 << 20  # words that a Python worker remembers

WORD = re.compile(r"[^\W_]+")
NEAR = 6  # words on either side that make up a context window
QUOTED, REPORTED, AIMED = 0.2, 0.5, 1.5  # what a match weighs in such a context
MISSPELLED = 0.5  # what a misspelled term weighs
QUOTES = re.compile("[\"“”„«»‹›]")
# Words that report speech, and words that address the reader.
SPEECH = frozenset(
    "said says called calls wrote word words term insult slur quote quoted dit appelé mot insulte "
    "sagte nannte wort beleidigung dijo llamó palabra insulto".split()
)
ADDRESS = frozenset("you your yours yourself toi bist dich eres".split())


class Node:
    """A place in a trie: what follows, the term that ends here, and how far terms below must match exactly."""

    __slots__ = ("below", "term", "intact")

    def __init__(self):
        self.below: dict[str, Node] = {}
        self.term, self.intact = -1, 1 << 30


class Lexicon:
    """Terms, of which the firm ones are in tries and found by automata that allow one edit.

    One edit leaves either half of a term as it is.  So a trie of the terms finds edits in
    their last halves, and a trie of the reversed terms finds those in their first halves.
    """

    def __init__(self, terms: list[str], firm: list[bool], innocent: frozenset[str] = frozenset()):
        self.terms, self.innocent, self.known = terms, innocent, {}
        self.exact = {t: i for i, t in enumerate(terms)}
        self.longest = max(map(len, terms), default=0)
        self.forwards, self.backwards = Node(), Node()
        for i, term in enumerate(terms):
            if firm[i] and len(term) >= SHORTEST:
                self._add(self.forwards, term, i, len(term) // 2)
                self._add(self.backwards, term[::-1], i, len(term) - len(term) // 2)

    @staticmethod
    def _add(node: Node, term: str, i: int, intact: int) -> None:
        for letter in term:
            node = node.below.setdefault(letter, Node())
            node.intact = min(node.intact, intact)
        node.term = i

    def find(self, word: str) -> tuple[tuple[int, int], ...]:
        """Terms that a word may stand for, as ``(term, edits)``."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known = {}
            found = self._find(word)
            if len(word) <= self.longest:
                self.known[word] = found
        return found

    def _find(self, word: str) -> tuple[tuple[int, int], ...]:
        if word in self.exact:
            return ((self.exact[word], 0),)
        if not SHORTEST - 1 <= len(word) <= self.longest + 1 or word in self.innocent:
            return ()
        return tuple((i, 1) for i in sorted({*_accepted(self.forwards, word), *_accepted(self.backwards, word[::-1])}))


def _accepted(trie: Node, word: str) -> list[int]:
    """Intersect a trie with the automaton of all spellings within one edit of ``word``.

    The automaton is in one of two rows of states: before the edit it has read as many
    letters of the word as of the term, and after the edit the rest must be the same.
    """
    found, node, depth = [], trie, 0
    while node and depth <= len(word):
        if depth >= node.intact:
            found.append(_rest(node, word, depth + 1))  # a letter too many
            for child in node.below.values():
                found.append(_rest(child, word, depth))  # a letter that the word lacks
                found.append(_rest(child, word, depth + 1))  # another letter
        node = node.below.get(word[depth]) if depth < len(word) else None
        depth += 1
    return [term for term in found if term >= 0]


def _rest(node: Node | None, word: str, start: int) -> int:
    """The term that the letters from ``start`` on lead to, or -1."""
    if start > len(word):
        return -1
    for i in range(start, len(word)):
        node = node.below.get(word[i])
        if node is None:
            return -1
    return node.term


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with their weights, known words that resemble them, and the regression."""

    terms: list[str]
    weights: np.ndarray  # of each term: without the documents of one fold, and last with all
    innocent: frozenset[str] = frozenset()
    factors: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def lexicon(self) -> Lexicon:
        return Lexicon(self.terms, list(self.weights[:, -1] >= FIRM_WEIGHT), self.innocent)


def context_score(text: str, spans: list[tuple[int, int]], i: int) -> float:
    """How far the words around the ``i``-th one let it count as abuse."""
    first, last = max(0, i - NEAR), min(len(spans), i + NEAR + 1)
    start, end = spans[i]
    before, after = text[spans[first][0] : start], text[end : spans[last - 1][1] + 1]
    around = {text[a:b] for a, b in spans[first:last]}
    score = 1.0
    if len(QUOTES.findall(before)) % 2 and QUOTES.search(after):
        score *= QUOTED
    if around & SPEECH:
        score *= REPORTED
    elif around & ADDRESS:
        score *= AIMED
    return score


def judge(text: str | None, lexicon: Lexicon, weights: np.ndarray) -> tuple[list[float], list[str]]:
    """Measures of a text for the regression, and the terms that count against it."""
    text = (text or "").lower()
    words = WORD.findall(text)
    hits = {w: f for w in set(words) if (f := [(i, e) for i, e in lexicon.find(w) if weights[i] >= LEAST_WEIGHT])}
    weighed: dict[int, float] = {}
    if hits:
        spans = [m.span() for m in WORD.finditer(text)]
        for n, word in enumerate(words):
            if word in hits:
                score = context_score(text, spans, n)
                # What a misspelled word may stand for counts once, for the weightiest term.
                i, edits = max(hits[word], key=lambda hit: weights[hit[0]])
                weighed[i] = max(weighed.get(i, 0.0), score * weights[i] * (MISSPELLED if edits else 1))
    measures = [1.0, sum(weighed.values()), max(weighed.values(), default=0.0), np.log1p(len(words))]
    return measures, [lexicon.terms[i] for i in sorted(weighed)]


_lexicons: dict = {}


def _lexicon_of(key: str, model: ToxicityModel) -> Lexicon:
    """The model's trie, built once in each Python worker."""
    if key not in _lexicons:
        _lexicons.clear()
        _lexicons[key] = model.lexicon()
    return _lexicons[key]


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from the documents that ``labels`` marks with 0 or 1.

    A document that is marked toxic once is toxic.  Null texts, ids and marks teach
    nothing.  With labels of one kind only, no term is learned and all texts score alike.
    What reaches the driver is bounded by the constants of this module, whatever the
    size of the corpus.
    """
    marks = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    marks = marks.groupBy(F.col(id_col).alias("of")).agg(F.max(label_col).cast("int").alias("mark"))
    share = MOST_LABELLED / max(marks.count(), 1)
    if share < 1:
        marks = marks.where(F.pmod(F.xxhash64("of"), F.lit(1 << 20)) < int(share * (1 << 20)))
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    known = known.join(F.broadcast(marks), F.col("id") == F.col("of"))
    # Copies of a text fall into one fold.
    known = known.select("text", "mark", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold"))

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(set(WORD.findall(t.lower()))))

    folds = [F.count(F.when((F.col("fold") == f) & (F.col("mark") == m), 1)).alias(f"n{m}_{f}") for m in (0, 1) for f in range(FOLDS)]
    sizes = np.array(known.agg(*folds).first(), float).reshape(2, FOLDS)
    if not sizes.sum(axis=1).all():
        return _constant(sizes)
    words = stored(known.select("mark", "fold", F.explode(distinct_words("text")).alias("word")).groupBy("word").agg(*folds), "toxicity-words")
    clean, toxic = (sum(F.col(f"n{m}_{f}") for f in range(FOLDS)) for m in (0, 1))
    share = float(sizes[1].sum() / sizes.sum())
    weight = F.log((toxic + PRIOR * share) / (clean + PRIOR * (1 - share))) - float(np.log(share / (1 - share)))
    telling = words.where(toxic >= 2).withColumn("weight", weight).where(F.col("weight") >= LEAST_WEIGHT)
    table = telling.orderBy((F.col("weight") * toxic).desc(), "word").limit(MOST_TERMS).drop("weight").toPandas()
    terms = table["word"].tolist()
    counts = table.drop(columns="word").to_numpy(float).reshape(-1, 2, FOLDS)
    model = ToxicityModel(terms, _weights(counts, sizes))
    lexicon = model.lexicon()

    @F.pandas_udf("boolean")
    def resembles(batch: pd.Series) -> pd.Series:
        return batch.map(lambda w: any(edits for _, edits in lexicon.find(w)))

    ordinary = words.where((clean >= 2) & resembles("word")).orderBy(clean.desc(), "word").limit(MOST_INNOCENT)
    model = ToxicityModel(terms, model.weights, frozenset(r.word for r in ordinary.select("word").collect()))
    measured = _measured(known, model, "text", F.col("fold")).select("mark", "measured.measures").toPandas()
    return ToxicityModel(terms, model.weights, model.innocent, _regression(np.stack(measured["measures"]), measured["mark"].to_numpy(float)))


def _weights(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log-odds of each term, without the documents of each fold and with all."""
    found = []
    for left_out in [*np.eye(FOLDS), np.zeros(FOLDS)]:
        clean, toxic = (counts * (1 - left_out)).sum(axis=2).T
        n = (sizes * (1 - left_out)).sum(axis=1)
        share = np.clip(n[1] / max(n.sum(), 1), 1e-6, 1 - 1e-6)
        odds = np.log((toxic + PRIOR * share) / (clean + PRIOR * (1 - share))) - np.log(share / (1 - share))
        found.append(np.where(toxic >= 1, odds, 0))
    return np.array(found).T.reshape(-1, FOLDS + 1)


def _constant(sizes: np.ndarray) -> ToxicityModel:
    clean, toxic = sizes.sum(axis=1)
    return ToxicityModel([], np.zeros((0, FOLDS + 1)), factors=np.array([np.log((toxic + 0.5) / (clean + 0.5)) if sizes.any() else -1.0, 0, 0, 0]))


def _regression(measures: np.ndarray, marks: np.ndarray, doubt: float = 1.0, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty on large factors."""
    scale = np.maximum(measures.std(axis=0), 1e-9)
    scale[0] = 1
    x, factors = measures / scale, np.zeros(measures.shape[1])
    penalty = np.diag([1e-6] + [doubt] * (len(factors) - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ factors, -30, 30)))
        slope = x.T @ (marks - p) - penalty @ factors
        bend = (x * (p * (1 - p))[:, None]).T @ x + penalty
        factors += np.clip(np.linalg.solve(bend, slope), -5, 5)
    return factors / scale


def _measured(docs: DataFrame, model: ToxicityModel, text_col: str, fold) -> DataFrame:
    table, key = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.pandas_udf("measures array<double>, terms array<string>")
    def measure(texts: pd.Series, folds: pd.Series) -> pd.DataFrame:
        lexicon = _lexicon_of(key, table.value)
        found = [judge(t, lexicon, table.value.weights[:, f]) for t, f in zip(texts, folds)]
        return pd.DataFrame(found, columns=["measures", "terms"])

    return docs.withColumn("measured", measure(F.col(text_col), fold))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """Add a column ``into`` with ``score``, the probability that a text is toxic, and the ``terms`` found.

    Null and empty texts are scored like texts without any term.  All other columns and
    rows stay as they are.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    rows = _measured(rows, model, "text", F.lit(FOLDS))
    total = sum(F.col("measured.measures")[i] * float(x) for i, x in enumerate(model.factors))
    judged = F.struct((1 / (1 + F.exp(-total))).alias("score"), F.col("measured.terms").alias("terms"))
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != into], judged.alias(into))
