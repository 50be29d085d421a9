"""Toxicity classifier with counterfactual regularisation.

A logistic model over the presence of letter sequences (so inflected and joined
forms of a slur are known too) is fitted on labelled documents.  The sequences
most associated with the label are counted over the whole sample first.  In
labelled sentences that mention a group of people, the group's name is swapped
for another's, and the squared change of the score is penalised, so naming a
group neither raises nor lowers a score.

Few sequences carry toxicity, so an L1 penalty empties the weights of the
others; a single slur then counts the same in a long text as in a short one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.llm.common import store

#: Most labelled documents of each class that the model is fitted on.
SAMPLE = 5000
#: Letter sequences of these lengths are features, the most associated ones that occur in enough documents.
LENGTHS, FEATURES, LEAST_TEXTS = (4, 5), 300, 3
#: Words that name groups of people; swapping one for another must not change a score.
IDENTITY_TERMS = (
    "asian", "atheist", "bisexual", "black", "blind", "buddhist", "catholic", "christian", "deaf", "disabled",
    "elderly", "female", "gay", "hindu", "homosexual", "immigrant", "jewish", "latino", "lesbian", "male", "men",
    "migrant", "muslim", "old", "poor", "queer", "refugee", "sikh", "straight", "transgender", "white", "women", "young",
)

_word = re.compile(r"[^\W\d_]+")
_sentence = re.compile(r"[.!?\n]+")


def sequences(text: str) -> set[str]:
    """The distinct letter sequences of a whole text, lower-cased."""
    found = set(_word.findall(text.lower()))
    return {w[i : i + n] for w in found for n in LENGTHS for i in range(len(w) - n + 1)}


def swapped(text: str, terms: Sequence[str] = IDENTITY_TERMS) -> Iterator[tuple[str, str]]:
    """Each sentence that names a group, with the same sentence naming the next group of ``terms``."""
    after = dict(zip(terms, [*terms[1:], *terms[:1]]))
    if after.keys() & set(_word.findall(text.lower())):
        for sentence in _sentence.split(text.lower()):
            other = _word.sub(lambda m: after.get(m[0], m[0]), sentence)
            if other != sentence:
                yield sentence, other


def association(bad: np.ndarray, good: np.ndarray, n_bad: int, n_good: int) -> np.ndarray:
    """Log-likelihood ratio of how often features occur in either class; negative if rarer in the first."""
    rate = (bad + good) / (n_bad + n_good)
    total = np.zeros(len(rate))
    for seen, n in ((bad, n_bad), (good, n_good)):
        for k, r in ((seen, rate), (n - seen, 1 - rate)):
            total += np.where(k > 0, k * np.log(np.maximum(k, 1e-9) / np.maximum(n * r, 1e-9)), 0)
    return 2 * total * np.where(bad / n_bad > good / n_good, 1, -1)


def present(text: str, features: Sequence[str]) -> np.ndarray:
    low = text.lower()
    return np.fromiter((f in low for f in features), bool, len(features))


def fit(x: np.ndarray, toxic: np.ndarray, changes: np.ndarray, swap: float = 1.0, sparse: float = 3e-4, steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights and intercept by accelerated proximal gradient steps.

    ``changes`` holds, per swapped sentence, how its features changed; ``swap``
    weighs the penalty on the score changes, ``sparse`` the L1 penalty.
    """
    x = x.astype(float)
    balance = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    changes = changes / np.sqrt(max(len(changes), 1))
    bend = 0.25 * np.linalg.norm(np.column_stack([x, np.ones(len(x))]) * np.sqrt(balance)[:, None], 2) ** 2
    pace = 1 / (bend + 2 * swap * np.linalg.norm(changes, 2) ** 2)
    weights = ahead = np.zeros(x.shape[1])
    bias = ahead_bias = 0.0
    for step in range(steps):
        slope = (1 / (1 + np.exp(-np.clip(x @ ahead + ahead_bias, -30, 30))) - toxic) * balance
        moved = ahead - pace * (x.T @ slope + 2 * swap * changes.T @ (changes @ ahead))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparse, 0)
        moved_bias = ahead_bias - pace * slope.sum()
        momentum = step / (step + 3)
        ahead, ahead_bias = moved + momentum * (moved - weights), moved_bias + momentum * (moved_bias - bias)
        weights, bias = moved, moved_bias
    return weights, float(bias)


def train(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> dict[str, float]:
    """Weight by letter sequence, and the intercept under the empty one.

    Fitted on up to ``sample`` documents of each class of ``labels`` (``key``,
    ``label``), drawn by a hash of the key; NULL labels are ignored.  Without
    examples of both classes nothing is learnt and every text scores 0.5.
    """
    known = labels.where(F.col("label").isNotNull()).select(F.col(key).alias("id"), (F.col("label") == 1).alias("toxic"))
    order = F.xxhash64("id", F.lit("draw"))
    drawn = known.where("toxic").orderBy(order, "id").limit(sample).union(known.where("not toxic").orderBy(order, "id").limit(sample))
    texts = df.select(df[key].alias("id"), df[text].alias("text")).join(F.broadcast(drawn), "id")  # 2 * sample ids at most
    texts = store(texts.select("toxic", F.coalesce("text", F.lit("")).alias("text")), "labelled-texts")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bad, good = Counter(), Counter()
            for toxic, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                (bad if toxic else good).update(sequences(t.as_py()))
            found = list(bad.keys() | good.keys())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *(pa.array([c[f] for f in found], pa.int64()) for c in (bad, good))], names=["feature", "bad", "good"])

    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_bad, n_good = sizes.get(True, 0), sizes.get(False, 0)
    if not n_bad or not n_good:
        return {"": 0.0}
    counts = texts.mapInArrow(count, "feature string, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    seen = counts.where(F.col("bad") + F.col("good") >= LEAST_TEXTS)
    apart = F.abs(F.col("bad") / n_bad - F.col("good") / n_good) / F.sqrt((F.col("bad") + F.col("good")) / (n_bad + n_good))
    rows = seen.orderBy(apart.desc(), "feature").limit(4 * FEATURES).toPandas()
    rows["apart"] = association(rows["bad"].to_numpy(), rows["good"].to_numpy(), n_bad, n_good)
    features = rows.sort_values(["apart", "feature"], ascending=False)["feature"].head(FEATURES).tolist()

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                t = t.as_py()
                pairs = {(present(b, features).astype(np.int8) - present(a, features)).tobytes() for a, b in swapped(t)}
                yield pa.RecordBatch.from_arrays([pa.array([toxic]), pa.array([present(t, features).tobytes()]), pa.array([sorted(pairs)], pa.list_(pa.binary()))], names=["toxic", "marks", "changes"])

    marks = texts.mapInArrow(mark, "toxic boolean, marks binary, changes array<binary>").toPandas()
    x = np.stack([np.frombuffer(m, bool) for m in marks["marks"]])
    names = " . ".join(IDENTITY_TERMS)
    changes = [present(b, features).astype(float) - present(a, features) for a, b in swapped(names)]
    changes += [np.frombuffer(c, np.int8).astype(float) for c in {c for found in marks["changes"] for c in found}]
    weights, bias = fit(x, marks["toxic"].to_numpy(bool), np.stack(changes))
    return {f: float(w) for f, w in zip(features, weights) if w} | {"": bias}


def score(df: DataFrame, weights: Mapping[str, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is more toxic) of every whole text; NULL counts as empty, repeated rows repeat."""
    features = [f for f in weights if f]
    values = np.array([weights[f] for f in features], float)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margin = np.array([values[present(t.as_py() or "", features)].sum() for t in batch.column(1)], float) + weights.get("", 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))], names=[key, "score"])

    return df.select(df[key], df[text]).mapInArrow(run, f"`{key}` {dict(df.dtypes)[key]}, score double")
