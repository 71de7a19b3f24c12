"""Severity of toxic language by cumulative-link ordinal regression.

One weight per word serves all grades: the weighted words of a text give a position on a line,
and ordered thresholds cut the line into grades. The model gives the chance of every grade, and
with them the expected severity.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents to learn from, at most; taken by hash of their id.
SAMPLE = 20_000
#: Words that the model may weigh, those most typical of toxic or of other documents.
VOCABULARY = 2_000
#: A word counts as typical if its shares differ by so many standard errors, in so many documents or more.
LEAST_Z, LEAST_DOCS = 4.0, 5
#: What surrounds a word isn't part of it.
EDGES = b".,;:!?\"'()[]{}<>*#$%&|-_"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass(frozen=True)
class SeverityModel:
    """Weights by word, and rising thresholds between the grades 0, 1, 2, ..."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def above(self, position: np.ndarray) -> np.ndarray:
        """Chance of a grade above 0, above 1, and so on, a column each."""
        return sigmoid(np.asarray(position)[:, None] - self.thresholds)

    def position(self, text: bytes) -> float:
        """Sum of the weights of a text's words; a word's second use counts less than its first."""
        known = Counter(filter(self.weights.__contains__, (w.strip(EDGES) for w in text.lower().split())))
        return sum(self.weights[w] * np.log1p(n) for w, n in known.items())


def fit(features: np.ndarray, grades: np.ndarray, n_grades: int, penalty: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the most likely cumulative-link model, by gradient descent with momentum (Adam).

    The gaps between thresholds are held positive by an exponential, so that the grades stay in order.
    """
    n, d = features.shape
    seen = np.bincount(grades, minlength=n_grades).cumsum()[:-1] / max(n, 1)
    start = np.log(np.clip(seen, 1e-3, 1 - 1e-3) / (1 - np.clip(seen, 1e-3, 1 - 1e-3)))
    gaps = np.maximum(np.diff(start), 0.05)
    params = np.concatenate([np.zeros(d), start[:1], np.log(gaps)])
    m, v = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.append(params[d], np.exp(params[d + 1:])))
        position = features @ params[:d].astype(features.dtype)
        # Chance of each grade: the difference of neighbouring cumulative chances.
        below = np.column_stack([np.zeros(n), sigmoid(thresholds - position[:, None]), np.ones(n)])
        each = np.arange(n)
        upper, lower = below[each, grades + 1], below[each, grades]
        chance = np.maximum(upper - lower, 1e-12)
        slope_upper, slope_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_threshold = np.array([(slope_lower[grades == g + 1].sum() - slope_upper[grades == g].sum()) / n for g in range(n_grades - 1)])
        by_gap = np.cumsum(by_threshold[::-1])[::-1]
        pull = (slope_upper - slope_lower).astype(features.dtype)
        gradient = np.concatenate([features.T @ pull / n + penalty * params[:d],
                                   by_gap[:1], by_gap[1:] * np.exp(params[d + 1:])])
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        params = params - 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return params[:d], np.cumsum(np.append(params[d], np.exp(params[d + 1:])))


def word_sets(texts: Column) -> Column:
    """Distinct words of a text, lower-cased, without the marks around them."""
    marks = EDGES.decode()
    words = F.transform(F.split(F.lower(texts), r"[\x20\x09-\x0D]+"), lambda w: F.btrim(w, F.lit(marks)))
    return F.array_remove(F.array_distinct(words), "")


def typical_words(sample: DataFrame) -> dict[bytes, bool]:
    """Words whose share of toxic documents differs most from their share of others, and whether they speak for toxicity."""
    n_toxic, n_other = (int(n or 0) for n in sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())
    if not n_toxic or not n_other:
        return {}
    counts = (sample.select("toxic", F.explode(word_sets(F.col("text"))).alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")))
    share = (F.col("a") + F.col("b")) / (n_toxic + n_other)
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-12)) * (1 / n_toxic + 1 / n_other))
    z = (F.col("a") / n_toxic - F.col("b") / n_other) / error
    rows = (counts.where(F.col("a") + F.col("b") >= LEAST_DOCS).withColumn("z", z).where(F.abs("z") >= LEAST_Z)
            .orderBy(F.desc(F.abs("z")), "word").limit(VOCABULARY).collect())
    return {row["word"].encode(): row["z"] > 0 for row in rows}


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", grades: int = 4) -> SeverityModel:
    """Learn severity from labels (id, toxic 0 or 1).

    Labels only tell toxic from other texts. Toxic ones are graded from 1 up by how many words typical
    of toxic texts they hold, in equal parts; the others are grade 0. Documents and labels without an
    id, a text or a label are passed over. Without both kinds of label, every text scores about zero.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col(id_column).isNotNull())
             .groupBy(F.col(id_column).alias("label_id")).agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("label_id"), "label_id").limit(SAMPLE))
    sample = (docs.select(F.col(id_column).alias("label_id"), F.col(text_column).alias("text")).where(F.col("text").isNotNull())
              .join(F.broadcast(known), "label_id").select("toxic", "text"))
    typical = typical_words(sample)
    order = {word: i for i, word in enumerate(typical)}
    if not order:
        return SeverityModel({}, np.array([20.0, 21.0, 22.0][:grades - 1]))

    @F.pandas_udf("array<int>")
    def uses(texts: pd.Series) -> pd.Series:
        """Places in the vocabulary of all uses of its words."""
        return texts.map(lambda t: [order[w] for w in (w.strip(EDGES) for w in t.lower().split()) if w in order])

    rows = sample.select("toxic", uses(F.col("text").cast("binary")).alias("uses")).collect()
    features = np.zeros((len(rows), len(order)), np.float32)
    for i, row in enumerate(rows):
        np.add.at(features[i], np.array(row["uses"], np.int64), 1)
    toxic = np.array([row["toxic"] for row in rows])
    telling = features[:, np.array(list(typical.values()))].sum(1)
    cuts = np.quantile(telling[toxic == 1], np.arange(1, grades - 1) / (grades - 1)) if toxic.any() else []
    graded = np.where(toxic == 1, 1 + np.searchsorted(cuts, telling, side="left"), 0)
    weights, thresholds = fit(np.log1p(features, out=features), graded, grades)
    return SeverityModel({word: float(w) for word, w in zip(order, weights)}, thresholds)


def severity(docs: DataFrame, model: SeverityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``toxic`` (more likely than not), ``severity`` (expected grade) and ``toxic_chance``.

    Null and empty texts have the severity of a text without telling words. Other columns are not carried along.
    """

    @F.pandas_udf("severity double, toxic_chance double")
    def score(texts: pd.Series) -> pd.DataFrame:
        above = model.above(np.array([model.position(t) for t in texts], float))
        return pd.DataFrame({"severity": above.sum(1), "toxic_chance": above[:, 0]})

    scored = docs.select(F.col(id_column), score(F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))).alias("s"))
    return scored.select(id_column, (F.col("s.toxic_chance") > 0.5).alias("toxic"), "s.severity", "s.toxic_chance")
