"""Languages of documents, as mixtures estimated from character n-grams.

Training counts the n-grams of every labelled text by language.  A document is then
taken as a sequence of short stretches, each in one language.  Expectation
maximisation estimates what share of the stretches every language has, for the most
likely language alone, for the two most likely and so on; the set whose likelihood
gains more than its further shares cost (the Bayesian information criterion) is
chosen.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 16
STRETCH = 32  # n-grams
BLOCK = 1 << 20  # code points held at a time
SMOOTHING = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram buckets (rows) in each language (columns)."""

    languages: tuple[str, ...]
    log_p: np.ndarray


def grams(text: str) -> np.ndarray:
    """Bucket of every three-character sequence of a lower-cased text."""
    codes = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "replace"), np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def blocks(text: str) -> list[str]:
    return [text[i : i + BLOCK] for i in range(0, len(text), BLOCK)]


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of all labelled texts.

    Tasks send one number per language and bucket.  What reaches the driver depends on
    the number of languages only.  Rows without a text or language teach nothing.
    """

    def count(batches):
        seen = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                for block in blocks(text.as_py()):
                    seen[lang.as_py()] += np.bincount(grams(block), minlength=BUCKETS)
        for lang, counts in seen.items():
            used = np.flatnonzero(counts)
            columns = [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(counts[used])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(text_col, lang_col)
    counted = known.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    languages = tuple(sorted(table["lang"].unique()))
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    counts[table["bucket"], np.searchsorted(languages, table["lang"].to_numpy(str)) if languages else []] += table["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", into: str = "language") -> DataFrame:
    """Add a column ``into`` with the main language, its share and the chosen set.

    ``lang`` is the language with the greatest share, and ``und`` with share 0 for texts
    that are null or have no letter, or if the model knows no language.  All other
    columns and rows stay as they are.
    """
    table = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, share double, languages array<string>")
    def mixture(texts: pd.Series) -> pd.DataFrame:
        model, out, group, held = table.value, [(UNDETERMINED, 0.0, [])] * len(texts), [], 0
        for i, text in enumerate(texts):
            if text and model.languages and any(map(str.isalpha, text)):
                group.append((i, _stretches(text, model)))
                held += len(text)
            if group and (held >= BLOCK or i == len(texts) - 1):
                _judge(group, model.languages, out)
                group, held = [], 0
        if group:
            _judge(group, model.languages, out)
        return pd.DataFrame(out, columns=["lang", "share", "languages"])

    return docs.withColumn(into, mixture(F.col(text_col)))


def _stretches(text: str, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of every stretch of a text in every language."""
    found = []
    for block in blocks(text):
        log_p = model.log_p[grams(block)]
        found.append(np.add.reduceat(log_p, np.arange(0, len(log_p), STRETCH), axis=0))
    return np.concatenate(found)


def _judge(group: list[tuple[int, np.ndarray]], languages: tuple[str, ...], out: list) -> None:
    lengths = np.array([len(s) for _, s in group])
    shares = choose_languages(np.concatenate([s for _, s in group]), lengths)
    for (i, _), share in zip(group, shares):
        best = int(share.argmax())
        out[i] = languages[best], float(share[best]), [languages[k] for k in np.flatnonzero(share)]


def choose_languages(log_p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Language shares of several documents, whose stretches follow each other in ``log_p``."""
    starts = np.cumsum(lengths) - lengths
    top = log_p.max(axis=1, keepdims=True)
    p = np.exp((log_p - top).astype(np.float64))
    everything = np.ones((len(lengths), log_p.shape[1]), bool)
    order = np.argsort(-_shares(p, everything, starts, lengths)[0], axis=1, kind="stable")
    # The single best language is the one in which the whole text is most likely.
    alone = np.add.reduceat(log_p.astype(np.float64), starts, axis=0).argmax(axis=1)
    order = np.concatenate([alone[:, None], order], axis=1)
    best_cost, best = np.full(len(lengths), np.inf), np.zeros(everything.shape)
    allowed = np.zeros_like(everything)
    rows = np.arange(len(lengths))
    for k in range(order.shape[1]):
        before = allowed.sum(axis=1)
        allowed[rows, order[:, k]] = True
        if k and (allowed.sum(axis=1) == before).all():
            continue
        shares, likelihood = _shares(p, allowed, starts, lengths)
        cost = (allowed.sum(axis=1) - 1) * np.log(lengths) - 2 * likelihood
        better = cost < best_cost
        best[better], best_cost = shares[better], np.minimum(cost, best_cost)
    return best


def _shares(p, allowed, starts, lengths, passes: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Mixture shares by expectation maximisation, and the documents' log-likelihoods."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    tiny = np.finfo(float).tiny
    for _ in range(passes if allowed.sum(axis=1).max() > 1 else 0):
        joint = p * np.repeat(shares, lengths, axis=0)
        joint /= np.maximum(joint.sum(axis=1, keepdims=True), tiny)
        shares = np.add.reduceat(joint, starts, axis=0) / lengths[:, None]
    total = np.maximum((p * np.repeat(shares, lengths, axis=0)).sum(axis=1), tiny)
    return shares, np.add.reduceat(np.log(total), starts)
