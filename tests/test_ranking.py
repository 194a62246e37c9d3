"""Global ranks, folds and list-depth reports without a single-partition window."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from donorlens.operators import ranking as R

# Scores and labels made up for the test.
SCORES = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, None]
LABELS = [1, 0, 1, 1, 0, 0, 0, 1, 0, 0]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([(i + 1, s, lab) for i, (s, lab) in enumerate(zip(SCORES, LABELS))],
                                 "contact_id long, score double, donation int")


def test_ranks_folds_and_precision(spark, scored):
    ranked = R.rank_by_score(scored)
    assert {r["contact_id"]: r["rank"] for r in ranked.df.collect()} == {i: i for i in range(1, 11)}
    folds = {r["contact_id"]: r["fold"] for r in R.assign_folds(scored.select("contact_id")).collect()}
    assert [folds[i] for i in range(1, 11)] == [1, 2, 3, 4, 5, 1, 2, 3, 4, 5]
    for k, p in [(2, 0.5), (4, 0.75), (2000, 0.4)]:
        assert R.precision_at_k(ranked, k).first()["precision"] == pytest.approx(p)


def test_gain_chart(spark, scored):
    chart = sorted(R.gain_chart(scored).collect(), key=lambda r: r["rank"])
    assert [r["gain"] for r in chart] == pytest.approx([0, .25, .25, .5, .75, .75, .75, .75, 1, 1, 1])
    assert chart[0]["perfect"] == 0 and chart[4]["perfect"] == 1
    assert all(r["gain"] <= r["perfect"] + 1e-12 for r in chart)


def test_lift_table(spark, scored):
    rows = {r["q"]: r for r in R.lift_table(R.rank_by_score(scored)).collect()}
    exp = {0.01: (0.025, 0.025, 2.5, 1, 1), 0.05: (0.125, 0.125, 2.5, 1, 1), 0.10: (0.25, 0.25, 2.5, 1, 1),
           0.25: (0.375, 0.625, 1.5, 1 / 3, 0.6)}
    for q, e in exp.items():
        r = rows[q]
        got = (r["hit_rate"], r["perfect_rate"], r["lift"], r["improvement"], r["share_of_perfect"])
        assert got == pytest.approx(e)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_global_rank_equals_window(spark, parts):
    rng = random.Random(parts)
    data = [(i, rng.choice([None, 0.5, 1.0, rng.random()]), rng.randint(0, 1)) for i in range(3000)]
    df = spark.createDataFrame(data, "contact_id long, score double, donation int").repartition(5)
    w = Window.orderBy(F.col("score").desc_nulls_last(), "contact_id")
    expect = {r["contact_id"]: (r["rank"], r["cum"]) for r in df.select(
        "contact_id", F.row_number().over(w).alias("rank"),
        F.sum("donation").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum")).collect()}
    ranked = R.rank_by_score(df, partitions=parts, running=True)
    got = {r["contact_id"]: (r["rank"], r["cum_donation"]) for r in ranked.df.collect()}
    assert got == expect and ranked.n == 3000
    folds = R.assign_folds(df.select("contact_id"), 5, partitions=parts).groupBy("fold").count().collect()
    sizes = [r["count"] for r in folds]
    assert max(sizes) - min(sizes) <= 1


def _lift_by_interpolation(scores, labels, depths):
    """The curve read at depth q by linear interpolation, computed row by row in Python."""
    order = sorted(range(len(scores)), key=lambda i: (scores[i] is None, -(scores[i] or 0), i))
    n, p = len(scores), sum(labels)
    gain = [0.0]
    for i in order:
        gain.append(gain[-1] + labels[i] / p)
    out = {}
    for q in depths:
        h = q * n
        f = int(h)
        nxt = gain[min(f + 1, n)]
        out[q] = (gain[f] + (h - f) * (nxt - gain[f]), min(1.0, h / p))
    return out


@pytest.mark.parametrize("seed,parts", [(1, 1), (2, 4), (3, 9)])
def test_lift_closed_form_matches_interpolation(spark, seed, parts):
    rng = random.Random(seed)
    n = rng.randint(50, 400)
    # Scores with ties and gaps, made up for the test.
    scores = [rng.choice([None, 0.1, 0.5, round(rng.random(), 2)]) for _ in range(n)]
    labels = [int(rng.random() < 0.2) for _ in range(n)]
    labels[0] = 1
    df = spark.createDataFrame([(i, s, y) for i, (s, y) in enumerate(zip(scores, labels))],
                               "contact_id long, score double, donation int")
    got = {r["q"]: (r["hit_rate"], r["perfect_rate"])
           for r in R.lift_table(R.rank_by_score(df, partitions=parts), depths=(0.01, 0.05, 0.1, 0.25, 0.5, 1.0))
           .collect()}
    expect = _lift_by_interpolation(scores, labels, (0.01, 0.05, 0.1, 0.25, 0.5, 1.0))
    for q, (hit, perfect) in expect.items():
        assert got[q][0] == pytest.approx(hit, abs=1e-12) and got[q][1] == pytest.approx(perfect, abs=1e-12)
