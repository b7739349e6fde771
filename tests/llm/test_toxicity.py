"""The penalty on swapped identity terms, with labelled sentences made up for the test, and odd tables."""

from __future__ import annotations

import random

import pytest

from borrowlens.llm import toxicity

LABELS = "doc_id long, toxic int"


def sentences(groups: tuple[str, str]) -> list[tuple[int, str, int]]:
    """Made-up sentences: insults mostly name the first group, neutral remarks mostly the second."""
    pick, rows = random.Random(1), []
    for i in range(800):
        toxic = i % 2
        group = groups[pick.random() < (0.1 if toxic else 0.9)]
        word = pick.choice(("grumblefoots", "snotwits") if toxic and pick.random() < 0.8 else ("neighbours", "voters", "singers"))
        rows.append((i, f"The {group} next door are {word} and {pick.choice(('tall', 'here', 'late'))}", toxic))
    return rows


@pytest.mark.parametrize("groups", [("muslims", "christians"), ("frauen", "männer"), ("immigrés", "réfugiés"), ("judíos", "budistas")])
def test_only_the_penalty_makes_neutral_mentions_score_alike(spark, groups):
    rows = sentences(groups)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], LABELS)
    neutral = spark.createDataFrame([(g, f"The {g} next door are singers") for g in groups] + [("insult", f"The {groups[1]} are grumblefoots")], "who string, text string")
    gaps = {}
    for penalty in (0.0, toxicity.COUNTERFACTUAL_WEIGHT):
        model = toxicity.train(docs, labels, penalty=penalty)
        scores = {r.who: r.toxicity for r in toxicity.score(neutral, model).collect()}
        gaps[penalty] = abs(scores[groups[0]] - scores[groups[1]])
        assert scores["insult"] > max(scores[groups[1]], 0.5)
    assert gaps[0.0] > 0.3 and gaps[toxicity.COUNTERFACTUAL_WEIGHT] < 0.05


def test_every_term_stands_in_one_row():
    terms = [term for row in toxicity.IDENTITY_TERMS for term in row]
    assert len(terms) == len(set(terms)) and all(len(row) > 1 for row in toxicity.IDENTITY_TERMS)


def test_odd_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (None, "", 0.5), (2, "x " * 200_000, 0.5), (2, "x", 0.5)], "doc_id long, text string, toxicity double")
    model = toxicity.train(docs, spark.createDataFrame([], LABELS))
    assert [r.toxicity for r in toxicity.score(docs, model).collect()] == pytest.approx([0.0] * 4)
    kept = toxicity.score(docs, model, into="score").collect()
    assert [r.toxicity for r in kept] == [0.5] * 4 and [r.score for r in kept] == pytest.approx([0.0] * 4)
    assert toxicity.score(docs.limit(0), model).count() == 0
