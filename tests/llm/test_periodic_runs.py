"""Periodic runs against a search that tries every period at every place."""

import random

import numpy as np
from pyspark.sql import functions as F

from donorlens.llm.periodic_runs import find_periodic_runs, runs_of_words


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - period:
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(24, 3 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    """Passages that repeat, repeat nearly, or repeat inside what repeats."""
    kinds, words = rng.choice([1, 2, 3, 5]), []
    for _ in range(rng.randint(0, 8)):
        part = [rng.randrange(kinds) for _ in range(rng.randint(1, 60))]
        if rng.random() < 0.5:
            part = part * rng.randint(1, 4) + [rng.randrange(kinds)]
        words += (part * rng.randint(1, 5))[:rng.randint(1, 200)]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = 9
    return words


def test_finds_every_run_of_random_repetitive_texts():
    rng = random.Random(3)
    for _ in range(40):
        texts = [repetitive_words(rng) for _ in range(20)]
        got = runs_of_words([np.array(t, dtype=np.int64) for t in texts])
        assert got == [all_runs(t) for t in texts]


def test_texts_are_whole_and_rows_are_kept(spark):
    line = "all work and no play makes a dull day \n"
    texts = [line * 5, None, "", " \t\n", "one two", line * 5, "x " * 300_000, "a b " * 30,
             "start " + line * 3 + "end"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "x"), (0, texts[0])],
                                 "doc_id long, text string").withColumn("runs", F.lit("clash"))
    rows = find_periodic_runs(docs).collect()
    assert len(rows) == len(texts) + 2
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert got[0] == got[5] == ([(0, 45, 9)], line.strip())
    assert got[1] == got[2] == got[3] == ([], "") and got[4] == ([], "one two")
    assert got[6] == ([(0, 300_000, 1)], "x")
    assert got[7] == ([(0, 30, 1)], "a b")  # only ASCII white space parts words
    assert got[8] == ([(1, 27, 9)], f"start {line.strip()} end")
    assert find_periodic_runs(docs.limit(0)).count() == 0
