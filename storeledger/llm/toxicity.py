"""Toxicity scores from a linear classifier over character n-grams.

Features are the distinct character n-grams of a text, hashed to a fixed
number of slots. Each slot is scaled by its naive Bayes log-count ratio, the
log of how much more often toxic texts contain it than clean ones, and a
logistic regression is fitted on the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.common import bounded_sample, fold_of
from storeledger.sources.raw import read_raw

# Labelled rows, at about most, that the classifier is fitted on.
TRAINING_ROWS = 30_000
TOXIC_FROM = 0.7
GRAM_LENGTHS = (3, 4, 5, 6)
SLOT_BITS = 18
# A slot counts only if its toxic count lies further than chance from what its
# total leads to expect, in standard deviations, and its rates differ enough.
NOISE = 4.0
LEAST_RATIO = 0.7

_CHUNK = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


class GramSlots:
    """Distinct n-gram slots of one text after another, through one reused bitmap."""

    def __init__(self):
        self.seen = np.zeros(1 << SLOT_BITS, dtype=bool)

    def of(self, text: str | None) -> np.ndarray:
        """Sorted slots of the lower-cased text; long texts are read in overlapping chunks."""
        text = f" {(text or '').lower()} "
        overlap = max(GRAM_LENGTHS) - 1
        for at in range(0, max(1, len(text) - overlap), _CHUNK):
            chunk = text[at : at + _CHUNK + overlap].encode("utf-32-le", "surrogatepass")
            codes = np.frombuffer(chunk, dtype=np.uint32).astype(np.uint64)
            grams = codes
            for n in range(2, max(GRAM_LENGTHS) + 1):
                if len(codes) < n:
                    break
                grams = grams[:-1] * _STEP + codes[n - 1 :]
                if n in GRAM_LENGTHS:
                    self.seen[(grams * _MIX) >> np.uint64(64 - SLOT_BITS)] = True
        slots = np.flatnonzero(self.seen)
        self.seen[slots] = False
        return slots


@dataclass
class ToxicityModel:
    """Log-count ratio and scaled logistic weight of every slot, and the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, slots: np.ndarray) -> float:
        """Probability that a text with these slots is toxic."""
        norm = float(np.sqrt(np.square(self.ratios[slots]).sum()))
        margin = self.intercept + (float(self.weights[slots].sum()) / norm if norm else 0.0)
        return float(1 / (1 + np.exp(-margin)))


def log_count_ratios(total: np.ndarray, toxic: np.ndarray, toxic_share: float) -> np.ndarray:
    """Per slot: log of its rate among toxic texts over its rate among clean ones.

    Slots that tell little, by ``NOISE`` and ``LEAST_RATIO``, get 0.
    """
    ratios = np.log((toxic + toxic_share) / toxic_share)
    ratios -= np.log((total - toxic + 1 - toxic_share) / (1 - toxic_share))
    deviation = np.abs(toxic - total * toxic_share) / np.sqrt(total * toxic_share * (1 - toxic_share) + 1)
    return np.where((deviation > NOISE) & (np.abs(ratios) > LEAST_RATIO), ratios, 0.0)


def count_slots(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(texts, toxic texts) that hold each slot, over all rows; each task sends one count per slot at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, counts = GramSlots(), np.zeros((2, 1 << SLOT_BITS), dtype=np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                slots = grams.of(text)
                counts[0, slots] += 1
                counts[1, slots] += toxic
        used = np.flatnonzero(counts[0])
        yield pd.DataFrame({"slot": used, "total": counts[0, used], "toxic": counts[1, used]})

    sums = (
        labelled.select("text", F.col("toxic").cast("long")).mapInPandas(count, "slot long, total long, toxic long")
        .groupBy("slot").agg(F.sum("total").alias("total"), F.sum("toxic").alias("toxic")).toArrow()
    )
    total, toxic = np.zeros((2, 1 << SLOT_BITS))
    slots = sums["slot"].to_numpy()
    total[slots], toxic[slots] = sums["total"].to_numpy(), sums["toxic"].to_numpy()
    return total, toxic


def fit_weights(features: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, passes: int = 200) -> ToxicityModel:
    """Logistic regression on ratio-scaled features of unit length, by accelerated gradient descent.

    Rows of unit length bound the curvature, so one fixed step size is safe.
    """
    n = len(features)
    slots, rows = np.concatenate(features), np.repeat(np.arange(n), [len(f) for f in features])
    norms = np.sqrt(np.bincount(rows, ratios[slots] ** 2, minlength=n)).clip(1e-9)
    values = ratios[slots] / norms[rows]
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3))
    weights = ahead = np.append(np.zeros(len(ratios)), np.log(share / (1 - share)))  # the last is the intercept
    for k in range(1, passes + 1):
        margin = np.bincount(rows, values * ahead[slots], minlength=n) + ahead[-1]
        error = (1 / (1 + np.exp(-margin)) - labels) / n
        gradient = np.append(np.bincount(slots, values * error[rows], minlength=len(ratios)), error.sum())
        new = ahead - 2.0 * gradient
        ahead = new + (k - 1) / (k + 2) * (new - weights)
        weights = new
    return ToxicityModel(ratios.astype(np.float32), (weights[:-1] * ratios).astype(np.float32), float(weights[-1]))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel | None:
    """Fit on a bounded number of rows of (text, toxic); None without a toxic and a clean row."""
    labelled = labelled.where("toxic IS NOT NULL")
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    ratios = log_count_ratios(*count_slots(labelled), sizes[1] / sum(sizes.values()))
    telling = ratios != 0

    @F.pandas_udf("array<int>")
    def slots(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grams = GramSlots()
        for texts in batches:
            yield pd.Series([s[telling[s]].astype(np.int32) for s in map(grams.of, texts)])

    sample = labelled.select("toxic", slots("text").alias("slots")).toArrow()
    features = [x.values.to_numpy() for x in sample["slots"]]
    return fit_weights(features, sample["toxic"].to_numpy().astype(np.int64), ratios)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1), replacing a column of that name.

    A NULL text counts as empty. Without a model every score is 0.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grams = GramSlots()
        for texts in batches:
            yield pd.Series([model.score(grams.of(t)) if model else 0.0 for t in texts], dtype="float64")

    return docs.withColumn("toxicity", score(F.col("text")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a classifier fitted on two of three folds of the labelled ones."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 3) == 1
    labels = read_raw(spark, folder, "labels").select("doc_id", "toxic").where(~held_out & F.col("toxic").isNotNull())
    model = fit_toxicity(docs.join(F.broadcast(bounded_sample(labels, "doc_id", TRAINING_ROWS)), "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
