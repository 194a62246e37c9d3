"""Operators that compare documents or sources: mixing, quality and archives."""

import gzip
import hashlib
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from donorlens.llm import quality_forest as Q
from donorlens.llm import source_mixing as M
from donorlens.llm import warc as W

LARGE = (1 << 53) + 1  # no float holds this id


def test_targets_share_out_what_is_cut_off(spark):
    sizes = {"a": 10, "b": 1000, "c": 400, "d": 0, None: 90}
    got = M.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    weight, total, capped = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), 1500.0, {}
    while True:  # share by weight, stop at three times the size, share the rest again
        free = {s: w for s, w in weight.items() if s not in capped}
        level = (total - sum(capped.values())) / sum(free.values())
        over = {s: 3.0 * sizes[s] for s, w in free.items() if level * w > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for r in got.collect():
        assert abs(r.target - capped.get(r.source, level * weight[r.source])) < 1e-9


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(rng.integers(1, 60)), "big" if i % 3 else f"s{i % 7}") for i in range(2000)]
    rows += [(5000, None, "big"), (5001, "", None), (5002, "one two", None), (5002, "one two", None), (None, "x", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    got = M.mix_sources(docs).toPandas()
    again = M.mix_sources(docs.repartition(3)).toPandas()
    columns = ["doc_id", "size", "taken"]
    assert got[columns].sort_values(columns).values.tolist().__repr__() == again[columns].sort_values(columns).values.tolist().__repr__()
    assert len(got) == len(rows) and (got.taken <= 3 * got["size"]).all()
    sums = got.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum", "source_size": "first"})
    assert (abs(sums.taken - sums.target) <= 1).all() and (sums["size"] == sums.source_size).all()
    mixed = M.apply_mix(docs)
    assert mixed.columns == docs.columns
    words = mixed.groupBy("source").agg(F.sum(M.word_count(F.col("text"))).alias("n")).toPandas().set_index("source").n
    assert all(abs(words[s] - t) <= 60 for s, t in sums.target.items() if s == s and s is not None)
    assert M.mix_sources(docs.where("false")).count() == M.apply_mix(docs.where("false")).count() == 0


def brute_counts(text):
    words = [w for line in text.split("\n") for w in line.split(" ") if w]
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if line.strip(" ")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def test_rule_counts_match_their_definitions():
    rng = np.random.default_rng(2)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b ", "é ", "\n", "x y ", "# ", " "], rng.integers(0, 60)))
        assert Q.rule_counts(text)[:5] == brute_counts(text)
    assert set(Q.rule_counts(None)) == {0}


def test_forest_rejects_bad_and_keeps_good_documents(spark):
    rng = np.random.default_rng(3)
    good = [" ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(rng.integers(40, 400))) + "." for _ in range(400)]
    bad = [" | ".join("#" * 3 + w for w in t.split()) for t in good[:60]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)] + [(900, None), (901, "short"), (901, "short")],
                                 "doc_id long, text string").withColumn("kept", F.lit(1))
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(0, 460, 2)] + [(1, None)], "doc_id long, quality int")
    got = Q.judge_quality(docs, labels).toPandas()
    assert len(got) == 463 and got[got.doc_id < 400].kept.mean() > 0.98 and not got[got.doc_id >= 400].kept.any()
    unlabelled = Q.judge_quality(docs, labels.where("false"))
    assert unlabelled.where("kept != (not base_failed)").count() == 0
    assert Q.judge_quality(docs.where("false"), labels).count() == 0


def test_forest_and_threshold_cover_every_labelled_row(spark):
    rng = np.random.default_rng(4)
    columns = [rng.integers(20, 400, 60_000) for _ in Q.COUNTS]
    table = spark.createDataFrame(pd.DataFrame(dict(zip(Q.COUNTS, columns)))).repartition(7)
    forest = Q.IsolationForest.draw(Q.feature_ranges(table))
    count = Q.leaf_counts(forest, table)
    assert count.shape == (Q.TREES, Q.LEAVES) and (count.sum(axis=1) == 60_000).all()
    # One good row in two thousand may go, and both kinds of rows count with their numbers.
    score, good, bad = np.array([0.6, 0.2, 0.4]), np.array([50, 99_000, 950]), np.array([900, 0, 100])
    assert Q.calibrated_threshold(score, good, bad) == pytest.approx(0.5)
    assert Q.calibrated_threshold(score, good, 0 * bad) == float("inf")


def test_rare_junk_without_a_label_is_rejected_in_a_large_table(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(rng.integers(40, 400))) + "." for _ in range(600)]
    bad = [" ".join(w.upper() for w in t.split()) for t in texts[:20]]
    junk = [" ".join(w + "|" * 40 for w in t.split()) for t in texts[20:23]]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts + bad + junk)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 600)) for i in range(620)], "doc_id long, quality int")
    got = Q.judge_quality(docs, labels).toPandas()
    assert got[got.doc_id < 600].kept.mean() > 0.98 and not got[got.doc_id >= 620].kept.any()


def test_archives_round_trip(spark, tmp_path):
    body = "<p>é same</p>" * 20
    pages = [(7, "http://a.example/1", body), (3, None, body), (9, "http://a.example/\r\n2", body), (4, "u", None), (5, "u", ""),
             (6, "u", "tiny"), (8, "u", "tiny"), (LARGE, "u", "big id " * 30), (LARGE + 2, "u", "big id " * 30), (10, "u", "long " * 50000), (None, "u", body)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    root = str(tmp_path / "archive")
    index = W.write_archives(table, root)
    got = {r.page_id: r for r in W.resolve_revisits(W.read_records(index, root)).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        first = {7: 3, 9: 3, LARGE + 2: LARGE}.get(page_id)
        assert (row.record_type, row.refers_to) == ("revisit" if first else "response", first)
    assert len(got) == len(pages)
    one = W.read_records(index.where("page_id = 10"), root).collect()
    assert len(one) == 1 and one[0].payload.decode() == "long " * 50000
    assert W.read_records(index.where("false"), root).count() == 0
    data = b"".join(p.read_bytes() for p in (tmp_path / "archive").glob("*.warc.gz"))
    records = gzip.decompress(data)
    assert records.count(b"WARC/1.1\r\n") == len(pages)
    assert len(re.findall(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", records)) == len(pages)


def test_close_ranges_are_read_together():
    spans = [(0, 10), (10, 5), (15 + W.MERGE_GAP + 1, 20), (W.MAX_READ * 2, 7)]
    assert [(a, b) for a, b, _, _ in W.byte_ranges(spans)] == [(0, 1), (2, 2), (3, 3)]
