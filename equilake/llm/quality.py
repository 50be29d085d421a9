"""Quality classifier by positive-unlabelled learning.

Reviewed good documents are trusted positives; everything else on the web is
unlabelled, not bad.  A small network over text measures is fitted by minimising
the non-negative unbiased risk: the risk of calling unlabelled text bad, less the
part of it that the class prior ascribes to hidden positives, never below zero.
The class prior is estimated as the positive share among reviewed documents.

The measures describe form, not vocabulary, so one model serves all languages.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Most positives, and most unlabelled documents, that the classifier is fitted on.
SAMPLE = 8000
#: The fitted prior stays this much below the estimate: one that is too high leaves bad text half undecided.
PRIOR_SHARE = 0.97
#: Words are measured in windows of this many, so that long texts need no more memory.
WINDOW = 1 << 15
VISIBLE = bytes(range(33, 127))
LETTERS = bytes(c for c in range(128) if chr(c).isalpha())
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SYMBOLS = bytes(set(VISIBLE) - set(LETTERS) - set(DIGITS) - set(b".,;:!?'\"()-"))
_tail = re.compile(rb"[^\w\s.,;:'\")\x80-\xff]{2,}(?:\s|$)")


def measures(text: str) -> list[float]:
    """Measures of a whole text: size, word form, symbols, letter case, repetition."""
    data = text.encode()
    words = data.split()
    n, size = max(len(words), 1), max(len(data), 1)
    kinds = [len(data) - len(data.translate(None, kind)) for kind in (LETTERS, UPPER, DIGITS, SYMBOLS, b".,", b"|", b"!?")]
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    distinct = sum(len(set(words[i : i + WINDOW])) for i in range(0, len(words), WINDOW))
    lines = data.split(b"\n")
    head = data[: len(data) // 2 + 1]
    squeezed = sum(len(zlib.compress(data[i : i + WINDOW], 1)) for i in range(0, len(data), WINDOW))
    return [
        np.log1p(len(words)),
        np.log1p(size / n),
        *(kind / size for kind in kinds[:4]),
        *(kind / n for kind in kinds[3:]),
        repeats / n,
        distinct / n,
        len(set(lines)) / len(lines),
        np.log1p(len(lines)) / np.log1p(n),
        len(_tail.findall(data)) / n,
        squeezed / size,
        head.count(b" ") * 2 / n,
    ]


@dataclass(frozen=True)
class Scorer:
    """A fitted network: standardised measures, one hidden layer, the probability of a good document."""

    mean: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x)[0], -30, 30)))

    def margin(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = np.column_stack([np.clip((x - self.mean) / self.scale, -8, 8), np.ones(len(x))])
        hidden = np.column_stack([np.tanh(inputs @ self.inner), np.ones(len(x))])
        return hidden @ self.outer, hidden, inputs


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 4000, batch: int = 256, hidden: int = 12) -> Scorer:
    """Minimise the non-negative unbiased risk (logistic loss) with Adam over random batches of both samples."""
    rng = np.random.default_rng(0)
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-6
    weights = [rng.normal(0, 0.3, (both.shape[1] + 1, hidden)), rng.normal(0, 0.3, hidden + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    of = np.arange(2 * batch) < batch
    good, share = np.where(of, prior / batch, 0), np.where(of, -prior / batch, 1 / batch)
    for step in range(1, steps + 1):
        drawn = [x[rng.integers(0, len(x), batch)] for x in (positive, unlabelled)]
        margin, layer, inputs = Scorer(mean, scale, *weights).margin(np.concatenate(drawn))
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        if (np.logaddexp(0, margin) * share).sum() >= 0:
            slope = good * (p - 1) + share * p
        else:  # the estimated risk of bad text has gone below zero: undo that first
            slope = -share * p
        back = np.outer(slope, weights[1][:-1]) * (1 - layer[:, :-1] ** 2)
        pace = 0.01 * (1 - step / (steps + 1))
        for i, grad in enumerate((inputs.T @ back, layer.T @ slope)):
            m, v = moments[i]
            grad = grad + 1e-4 * weights[i]
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights[i] = weights[i] - pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Scorer(mean, scale, *weights)


def _per_text(df: DataFrame, key: str, text: str, value: T.DataType, compute) -> DataFrame:
    """``key`` and ``value``, which ``compute`` makes of the measures of a batch's texts."""
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("value", value)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measures(t.as_py() or "") for t in batch.column(1)], float)
            if len(found):
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(compute(found))], names=[key, "value"])

    return df.select(df[key], df[text]).mapInArrow(run, schema)


def train(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> Scorer:
    """Fit on up to ``sample`` trusted positives of ``labels`` (``key``, ``label``) and as many unlabelled rows of ``df``.

    Both are drawn by a hash of the key, so the draw is the same every time.  Label 0
    is used only to estimate the class prior; NULL labels are ignored.  Without a
    trusted positive the scorer is undecided and gives every text 0.5.
    """
    known = labels.where(F.col("label").isNotNull()).select(F.col(key).alias("id"), "label")
    counts = known.agg(F.avg("label").alias("prior"), F.sum("label").alias("n")).first()
    order = F.xxhash64("id", F.lit("draw"))
    good = known.where("label = 1").select("id", F.lit(True).alias("good")).orderBy(order, "id").limit(sample)
    other = df.select(df[key].alias("id"), F.lit(False).alias("good")).orderBy(order, "id").limit(sample)
    drawn = F.broadcast(good.union(other))  # at most 2 * sample ids
    texts = df.select(df[key].alias("id"), df[text].alias("text")).join(drawn.select("id").distinct(), "id")
    found = _per_text(texts, "id", "text", T.ArrayType(T.DoubleType()), lambda x: list(x))
    rows = found.join(drawn, "id").select("good", "value").toPandas()
    of = rows["good"].to_numpy(bool)
    if not of.any():
        size = len(measures(""))
        return Scorer(np.zeros(size), np.ones(size), np.zeros((size + 1, 1)), np.zeros(2))
    x = np.stack(rows["value"].to_numpy())
    prior = min(max(PRIOR_SHARE * float(counts["prior"]), 0.01), 0.99)
    return fit(x[of], x[~of], prior)


def score(df: DataFrame, model: Scorer, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is better) of every whole text; NULL counts as empty, repeated rows repeat."""
    return _per_text(df, key, text, T.DoubleType(), model).withColumnRenamed("value", "score")
