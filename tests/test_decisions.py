"""Expected value, the solicit flag and the tab-separated export."""

import glob

import pytest

from donorlens.plans import campaign as C


def test_decision_rule(spark):
    # Probabilities and gifts made up for the test.
    rows = [(1, 0.25, 8.0), (2, 0.25, 10.0), (3, None, 10.0), (4, 0.5, float("nan"))]
    df = spark.createDataFrame(rows, "contact_id long, prob double, amount double")
    out = {r["contact_id"]: r for r in C.decide(df).collect()}
    assert out[1]["solicit"] == 0 and out[1]["predict"] == pytest.approx(2.0)
    assert out[2]["solicit"] == 1
    assert out[3]["solicit"] is None and out[3]["predict"] is None
    assert out[4]["solicit"] is None and out[4]["predict"] is None


def test_flagship_scores_and_exports(spark, sf001, tmp_path):
    out = C.score_campaign(spark, sf001, output=str(tmp_path / "job"))
    rows = out.collect()
    assert out.columns == ["contact_id", "prob", "amount", "predict", "solicit"]
    ids = [r["contact_id"] for r in rows]
    assert len(ids) == len(set(ids))
    for r in rows:
        if r["predict"] is None:
            assert r["solicit"] is None
        else:
            assert r["solicit"] == int(r["predict"] > 2)
    parts = glob.glob(str(tmp_path / "job" / "decisions" / "part-*"))
    text = "".join(open(p).read() for p in parts)
    lines = [ln for ln in text.splitlines() if ln]
    header = [ln for ln in lines if ln.startswith("contact_id")]
    assert header and header[0] == "contact_id\tsolicit"
    body = [ln.split("\t") for ln in lines if not ln.startswith("contact_id")]
    exported = {int(a): (None if b == "NA" else int(b)) for a, b in body}
    assert exported == {r["contact_id"]: r["solicit"] for r in rows}
    # after a rerun, the output folders hold that run's rows only
    C.score_campaign(spark, sf001, output=str(tmp_path / "job"))
    assert spark.read.parquet(str(tmp_path / "job" / "scores")).count() == len(rows)
    stored = spark.read.option("sep", "\t").option("header", True).csv(str(tmp_path / "job" / "decisions"))
    assert stored.count() == len(rows)
