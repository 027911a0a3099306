"""Toxicity by a chain of linear classifiers over hashed words and word beginnings.

Categories are predicted one after the other; each later classifier also sees
the probabilities of the earlier ones.  Those that it is trained with come
from models that did not see the row (out-of-fold), so that it learns how far
to trust them.

Documents: a null text, or one without words, has probability 0 throughout.  Labels: rows with a null label or without a document are left out; with
no labels at all every probability is 0.  Fitting uses the
``max_training_rows`` labelled documents whose hashed ids are smallest, which
is all of them in a smaller table; every document is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 18
FOLDS, STEPS, RATE, PENALTY = 3, 150, 0.1, 1e-4
MAX_TRAINING_ROWS = 8_000
#: Words that get a weight: those most telling by chi-square, of those in some training rows at least.
TELLING_WORDS, LEAST_ROWS = 1_000, 4
#: By default a document is first judged to be of low quality or not, then toxic or not.
CATEGORIES = {"low_quality": "1 - quality", "toxic": "toxic"}
#: ASCII capitals to small letters, and ASCII signs to spaces.
PLAIN = bytes(32 if c < 128 and not chr(c).isalnum() else c + 32 if 65 <= c <= 90 else c for c in range(256))


def word_cells(text: str | None) -> np.ndarray:
    """Hashed distinct words of a text and their first four and five bytes.

    The beginnings stand for the stems of inflected words.
    """
    words = set((text or "").encode().translate(PLAIN).split())
    words |= {w[:4] + b"-" for w in words} | {w[:5] + b"-" for w in words}
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % FEATURES


def probability(odds: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * odds) + 0.5


@dataclass
class LinearModel:
    """Weights of the hashed words, of the earlier categories' probabilities, and the intercept."""

    words: np.ndarray
    earlier: np.ndarray
    intercept: float

    def predict(self, cells: np.ndarray, owner: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Probability of every row; ``owner`` has the row of each cell."""
        return probability(np.bincount(owner, self.words[cells], len(earlier)) + earlier @ self.earlier + self.intercept)


def fit_linear(cells: np.ndarray, counts: np.ndarray, earlier: np.ndarray, truth: np.ndarray) -> LinearModel:
    """Logistic regression with an L2 penalty, fitted with Adam over all rows at once."""
    owner, share = np.repeat(np.arange(len(truth)), counts), truth.mean() if len(truth) else 0.0
    seen, hits = np.bincount(cells, minlength=FEATURES), np.bincount(cells, truth[owner], FEATURES)
    telling = np.where(seen >= LEAST_ROWS, (hits - seen * share) ** 2 / np.maximum(seen, 1), 0.0)
    used = np.argsort(-telling, kind="stable")[:TELLING_WORDS]
    place = np.full(FEATURES, -1)
    place[used] = np.arange(len(used))
    cells = place[cells]
    owner, cells = owner[cells >= 0], cells[cells >= 0]
    words, rows = len(used), max(1, len(truth))
    w, mean, square = np.zeros((3, words + earlier.shape[1] + 1))
    w[-1] = np.log((share + 0.01) / (1.01 - share))
    for step in range(1, STEPS + 1):
        model = LinearModel(w[:words], w[words:-1], w[-1])
        error = (model.predict(cells, owner, earlier) - truth) / rows
        grad = np.concatenate([np.bincount(cells, error[owner], words), earlier.T @ error, [error.sum()]]) + PENALTY * w
        grad[-1] -= PENALTY * w[-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        # The floor under the scale keeps words of very few rows from moving as fast as telling ones.
        w = w - RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
    weights = np.zeros(FEATURES, np.float32)
    weights[used] = w[:words]
    return LinearModel(weights, w[words:-1], float(w[-1]))


def fit_chain(cells: np.ndarray, counts: np.ndarray, labels: np.ndarray, fold: np.ndarray) -> list[LinearModel]:
    """A model per column of ``labels``; later ones are trained with out-of-fold predictions of earlier ones."""
    models, earlier = [], np.zeros((len(labels), 0))
    for truth in labels.T if len(labels) else []:
        models.append(fit_linear(cells, counts, earlier, truth))
        if len(models) < labels.shape[1]:
            unseen = np.zeros(len(truth))
            for k in range(FOLDS):
                out, owner = fold == k, np.repeat(fold == k, counts)
                part = fit_linear(cells[~owner], counts[~out], earlier[~out], truth[~out])
                unseen[out] = part.predict(cells[owner], np.repeat(np.arange(out.sum()), counts[out]), earlier[out])
            earlier = np.column_stack([earlier, unseen])
    return models


def predict_chain(models: list[LinearModel], texts: list[str | None]) -> np.ndarray:
    """Probability of every category, a row per text."""
    rows = [word_cells(t) for t in texts]
    counts, out = np.array([len(r) for r in rows], np.int64), np.zeros((len(texts), 0))
    cells = np.concatenate([np.zeros(0, np.int64), *rows])
    for model in models:
        out = np.column_stack([out, model.predict(cells, np.repeat(np.arange(len(rows)), counts), out)])
    return out * np.array([len(r) > 0 for r in rows], float)[:, None]


def training_rows(docs: DataFrame, labels: DataFrame, categories: dict[str, str], limit: int):
    """Hashed words, words per row, labels and folds of at most ``limit`` labelled documents."""
    known = labels.select("doc_id", *(F.expr(e).cast("double").alias(c) for c, e in categories.items())).dropna()
    # At most ``limit`` rows of a few numbers, so this side always fits a broadcast.
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    @F.arrow_udf("array<int>")
    def cells(texts: pa.Array) -> pa.Array:
        return pa.array([word_cells(t.as_py()).astype(np.int32) for t in texts], pa.list_(pa.int32()))

    table = docs.select("doc_id", "text").join(chosen, "doc_id").select(
        *categories, F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)).alias("fold"), cells("text").alias("cells")).toArrow()
    lists = table["cells"].combine_chunks()
    truth = np.column_stack([table[c].to_numpy() for c in categories])
    return (np.asarray(lists.flatten(), np.int64), np.asarray(lists.value_lengths(), np.int64), truth,
            table["fold"].to_numpy())


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, str] | None = None,
                   max_training_rows: int = MAX_TRAINING_ROWS, threshold: float = 0.45) -> DataFrame:
    """``docs`` with a probability ``p_<category>`` each, and ``toxic``: that of the last reaches ``threshold``.

    ``categories`` maps each category to the SQL expression that gives 1 or 0
    from a row of ``labels``.  Columns of ``docs`` that have an output's name
    are replaced.
    """
    categories = categories or CATEGORIES
    models = docs.sparkSession.sparkContext.broadcast(
        fit_chain(*training_rows(docs, labels, categories, max_training_rows)))

    @F.arrow_udf("array<double>")
    def chain(texts: pa.Array) -> pa.Array:
        found = np.zeros((len(texts), len(categories)))
        for at in range(0, len(texts), 500):
            part = predict_chain(models.value, texts[at:at + 500].to_pylist())
            found[at:at + 500, :part.shape[1]] = part
        return pa.array([*found], pa.list_(pa.float64()))

    names = [f"p_{c}" for c in categories]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (*names, "toxic")]
    scored = docs.select(*kept, chain("text").alias("_chain"))
    return scored.select(*kept, *(F.col("_chain")[k].alias(n) for k, n in enumerate(names)),
                         (F.col("_chain")[len(names) - 1] >= threshold).alias("toxic"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of each category, and the verdict, for every document."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_toxicity(docs.select("doc_id", "text"), labels).drop("text")
