"""Toxicity classifier that is regularised with counterfactual sentences.

A logistic regression over words and word beginnings learns from labelled documents.
Labelled documents that name a group of people are copied with the group swapped for
another, and the training penalises any change of the score between the two. So a score
can't rest on who is mentioned, and neutral mentions of a group aren't reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borrowlens.llm.common import Remembered, slices, stored, text_or_empty

#: Terms for groups of people in English, German, French and Spanish; each is swapped for the next one in its row.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "natives", "refugees"),
    ("disabled", "deaf", "blind"),
    ("old", "young"),
    ("frauen", "männer"),
    ("frau", "mann"),
    ("mädchen", "jungen"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("schwarze", "weiße", "asiaten"),
    ("schwule", "lesben", "heterosexuelle"),
    ("einwanderer", "einheimische", "flüchtlinge"),
    ("behinderte", "gehörlose", "blinde"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques"),
    ("homosexuels", "lesbiennes", "hétérosexuels"),
    ("immigrés", "réfugiés"),
    ("handicapés", "sourds", "aveugles"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos"),
    ("homosexuales", "lesbianas", "heterosexuales"),
    ("inmigrantes", "refugiados"),
    ("discapacitados", "sordos", "ciegos"),
)

#: At most so many labelled documents of either class are used to fit the classifier.
SAMPLE_PER_CLASS = 10_000
#: Words and word beginnings that a model looks at, besides the identity terms.
FEATURES = 300
BEGINNINGS = (4, 5, 6)
STEPS = 400
WEIGHT_DECAY = 2e-3
COUNTERFACTUAL_WEIGHT = 5.0
TOXIC_SCORE = 0.7

WORD = re.compile(r"[^\W\d_]+")


def _features_of(chunk: str) -> set[str]:
    """Words in a lower-case chunk of text, and their beginnings marked with a star."""
    words = WORD.findall(chunk)
    return {*words, *(f"{w[:n]}*" for w in words for n in BEGINNINGS if len(w) > n)}


class _Known(Remembered):
    """Places of the features of each chunk in the model."""

    def __init__(self, places: dict[str, int]):
        super().__init__(lambda chunk: tuple(places[f] for f in _features_of(chunk) if f in places))

    def of(self, text: str) -> list[int]:
        """The model's features in a text."""
        return sorted(set().union(*map(self.__getitem__, set(text.lower().split()))))


def swaps_of(terms: Iterable[tuple[str, ...]]) -> dict[str, str]:
    """Each identity term with the one that takes its place: the next in its row, and the first for the last."""
    return {term: row[(i + 1) % len(row)] for row in terms for i, term in enumerate(row)}


def swap_identities(text: str, swaps: dict[str, str]) -> str:
    """The text in lower case with each group of people swapped for another."""
    return WORD.sub(lambda m: swaps.get(m[0], m[0]), text.lower())


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


@dataclass(frozen=True)
class ToxicityModel:
    """Features with their weights, and the score of a text without any of them as a logit."""

    weights: dict[str, float]
    bias: float


def _sample(labels: DataFrame, per_class: int) -> DataFrame:
    """Labelled ids, at most ``per_class`` of each class, picked by hash; a repeated id is toxic if any row says so."""
    once = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picks = [once.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    return picks[0].union(picks[1]).withColumnRenamed("doc_id", "labelled_id")


def fit(rows: list[tuple[int, list[int], list[int]]], size: int, penalty: float = COUNTERFACTUAL_WEIGHT) -> tuple[np.ndarray, float]:
    """Weights and bias from (label, features, features after the swap), both classes weighing the same.

    ``penalty`` weighs the squared change of a score by the swap.
    """
    labels = np.array([r[0] for r in rows], np.float32)
    has = np.zeros((len(rows), size), np.float32)
    moved = np.zeros((sum(r[1] != r[2] for r in rows), size), np.float32)
    at = 0
    for i, (_, own, swapped) in enumerate(rows):
        has[i, own] = 1
        if own != swapped:
            moved[at, own] += 1
            moved[at, swapped] -= 1
            at += 1
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1)).astype(np.float32)
    weights, bias = np.zeros(size, np.float32), 0.0
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        error = share * (_probability(has @ weights + bias) - labels)
        slope = error @ has + WEIGHT_DECAY * weights
        if len(moved):
            slope = slope + penalty / len(moved) * ((moved @ weights) @ moved)
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = (weights - change[:-1]).astype(np.float32), bias - float(change[-1])
    return weights, bias


def train(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = SAMPLE_PER_CLASS,
    features: int = FEATURES,
    terms: Iterable[tuple[str, ...]] = IDENTITY_TERMS,
    penalty: float = COUNTERFACTUAL_WEIGHT,
) -> ToxicityModel:
    """Fit a classifier on labelled documents (``labels``: doc_id, toxic).

    At most ``per_class`` documents of either class are used. The model looks at the
    ``features`` words and word beginnings that tell the classes apart best, and at all
    identity ``terms``. Null texts count as empty. Without labels of both classes, as in
    empty tables, every text scores 0.
    """
    swaps = swaps_of(terms)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    rows = stored(texts.join(F.broadcast(_sample(labels, per_class)), F.col("doc_id") == F.col("labelled_id")).select("toxic", "text"), "labelled-texts")
    totals = dict(map(tuple, rows.groupBy("toxic").count().collect()))
    if set(totals) != {0, 1}:
        return ToxicityModel({}, -np.inf)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2048):
            toxic, clean = Counter(), Counter()
            for label, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                (toxic if label else clean).update(_features_of(text.lower()))
            names = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([toxic[n] for n in names], pa.int64()), pa.array([clean[n] for n in names], pa.int64())], ["feature", "in_toxic", "in_clean"])

    counted = rows.mapInArrow(count, "feature string, in_toxic long, in_clean long").groupBy("feature").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
    toxic, clean = F.col("in_toxic") / totals[1], F.col("in_clean") / totals[0]
    apart = (toxic - clean) * (toxic - clean) / (toxic + clean)
    best = [r.feature for r in counted.where("in_toxic + in_clean >= 5").orderBy(apart.desc(), "feature").limit(features).collect()]
    names = sorted({*best, *swaps})
    places = {n: i for i, n in enumerate(names)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(places)
        for part in slices(batches):
            texts = part.column(1).to_pylist()
            columns = [pa.array(map(known.of, ts), pa.list_(pa.int32())) for ts in (texts, [swap_identities(t, swaps) for t in texts])]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["toxic", "own", "swapped"])

    weights, bias = fit(list(map(tuple, rows.mapInArrow(read, "toxic int, own array<int>, swapped array<int>").collect())), len(names), penalty)
    return ToxicityModel(dict(zip(names, weights.tolist())), bias)


def score(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of the whole text, from 0 to 1, in a column ``into``; it replaces one of that name.

    A null text counts as empty and scores as a text without any known feature.
    """
    docs = docs.drop(into)
    values = np.array(list(model.weights.values()))
    places = {n: i for i, n in enumerate(model.weights)}
    names = [*docs.columns, into]
    at = next(i for i, name in enumerate(docs.columns) if name.lower() == "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(places)
        for part in slices(batches):
            logits = np.array([values[known.of(t or "")].sum() if places else 0.0 for t in part.column(at).to_pylist()]) + model.bias
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(_probability(logits))], names)

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}`{into}` double")


def held_out(doc_id: Column) -> Column:
    """Is this document kept from training, to measure the classifier on?"""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
