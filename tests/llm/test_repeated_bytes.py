"""Removal of repeated passages against a table of all passages, and the merge against plain sorting."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from donorlens.llm import repeated_bytes as R


def plain_removal(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    result = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(d, gone) if not g)
        edges = [i for i in range(len(d) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(d) else 0)]
        result.append((len(d), list(zip(edges[::2], edges[1::2])), kept))
    return result


def overlapping_texts(rng, n):
    """Texts made of shared passages with unlike surroundings, changed letters, loops and copies."""
    letters = "abcdefghij é中 "
    passages = ["".join(rng.choice(letters) for _ in range(rng.randint(150, 500))) for _ in range(12)]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages)
            start = rng.randint(0, 120)
            parts.append(rng.choice([p, p[start:], p[:-start - 1], "ab" * rng.randint(1, 200), rng.choice(letters) * 260,
                                     "".join(rng.choice(letters) for _ in range(rng.randint(1, 300)))]))
        texts.append("".join(parts))
    return texts + texts[:3] + [None, ""]


@pytest.mark.parametrize("crowded", [R.CROWDED, 3])
def test_removes_what_a_table_of_all_passages_removes(spark, crowded):
    texts = overlapping_texts(random.Random(crowded), 150)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit("clash"))
    rows = R.remove_repeats(docs.repartition(5), crowded=crowded).collect()
    got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in rows}
    assert len(rows) == len(texts)
    for i, expected in enumerate(plain_removal(texts)):
        assert got[i] == expected, i


def test_odd_rows(spark):
    long = random.Random(1).randbytes(200_000).hex()
    docs = spark.createDataFrame([(1, long), (1, "short"), (None, "short"), (2, long[:199]), (3, long[1000:1200])],
                                 "doc_id long, text string")
    got = sorted((r.n_bytes, [tuple(s) for s in r.spans]) for r in R.remove_repeats(docs).collect())
    assert got == [(5, []), (5, []), (199, []), (200, [(0, 200)]), (400_000, [(1000, 1200)])]
    assert R.remove_repeats(docs.limit(0)).count() == 0


def test_loser_tree_merges_runs_in_order():
    rng = random.Random(2)
    for _ in range(200):
        runs = [sorted({(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12))), b"x" * rng.randint(0, 3))
                        for _ in range(rng.randint(0, 20))}) for _ in range(rng.randint(1, 9))]
        coded = [R.front_coded(r, [False] * len(r)) for r in runs]
        merged = list(R.merge_runs([R.read_run(c) for c in coded]))
        assert [m[2] for m in merged] == sorted(s for r in runs for s, _ in r)
        last = b""
        for _, shared, suffix, _, _ in merged:
            assert shared == R.common_prefix(last, suffix)
            last = suffix
        assert [[m[2:4] for m in merged if m[0] == k] for k in range(len(runs))] == runs
