"""Response jobs against SQL, closed forms and plain Python."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorlens.plans import audit
from donorlens.plans import campaign as C
from donorlens.plans import response as R

from conftest import duck, rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "hot"])
@pytest.mark.parametrize("job,sql", [
    (R.gift_attribution, R.GIFT_ATTRIBUTION_SQL), (R.solicitation_history, R.SOLICITATION_HISTORY_SQL),
    (R.next_gift_survival, R.NEXT_GIFT_SURVIVAL_SQL)], ids=["attribution", "history", "survival"])
def test_matches_reference_sql(spark, data_root, tmp_path, scale, job, sql):
    source = f"{data_root}/{scale}"
    if scale == "hot":  # a third of gifts and mailings belong to one person
        source = str(tmp_path)
        for name in ("acts", "actions"):
            table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
            one = F.when(F.xxhash64(*table.columns) % 3 == 0, 7).otherwise(F.col("contact_id")).cast("long")
            table = table.distinct().withColumn("contact_id", one)
            table.coalesce(1).write.parquet(f"{source}/{name}.parquet")
        for name in ("contacts", "targets", "campaigns"):
            spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    df = job(spark, source)
    con = duck(source) if scale != "hot" else duck_folder(source)
    expected = con.execute(sql).fetchall()
    assert df.columns == [d[0] for d in con.description]
    assert rows(df.collect()) == rows(expected)


def duck_folder(source):
    import duckdb
    con = duckdb.connect()
    for name in ("acts", "actions"):
        con.execute(f"create view {name} as select * from read_parquet('{source}/{name}.parquet/*.parquet')")
    return con


def test_history_is_replaced(spark, sf001, tmp_path):
    folder = str(tmp_path / "history")
    counts = {R.solicitation_history(spark, sf001, output=folder).count() for _ in range(2)}
    assert counts == {spark.read.parquet(folder).count()}


def test_rule_validation_counts_every_training_contact(spark, sf01):
    got = {r.solicit: r for r in R.solicitation_rule_validation(spark, sf01).collect()}
    train = spark.read.parquet(f"{sf01}/targets.parquet").where("calibration = 1").toPandas()
    assert sum(r.contacts for r in got.values()) == len(train)
    assert sum(r.responders for r in got.values()) == (train.donation == 1).sum()
    assert sum(r.revenue for r in got.values()) == pytest.approx(train.amount.sum())
    assert got[1].expected_revenue > 2 * got[1].contacts and got[0].expected_revenue <= 2 * got[0].contacts


def test_calibration_is_the_best_rising_fit(spark):
    rng = np.random.default_rng(3)
    prob = np.round(rng.random(400), 2)
    gave = (rng.random(400) < prob ** 2).astype(int)
    df = spark.createDataFrame([(i, float(p), int(y)) for i, (p, y) in enumerate(zip(prob, gave))], "i long, prob double, donation int")
    got = R.calibrate(df, df).toPandas().sort_values("prob")
    # Plain pooling of neighbours that fall.
    blocks = []
    for p in np.unique(prob):
        blocks.append([gave[prob == p].mean(), (prob == p).sum(), 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, n, k), (b, m, j) = blocks[-2:]
            blocks[-2:] = [[(a * n + b * m) / (n + m), n + m, k + j]]
    expected = dict(zip(np.unique(prob), (v for v, _, k in blocks for _ in range(k))))
    assert np.abs(got.calibrated_prob - [expected[p] for p in got.prob]).max() < 1e-9
    assert R.calibrate(df, df.limit(0)).where("calibrated_prob is not null").count() == 0


def test_long_term_backtest_counts_what_came(spark, sf01):
    got = R.long_term_backtest(spark, sf01).collect()
    acts = {(r.id, r.contact_id, r.act_date, r.amount) for r in spark.read.parquet(f"{sf01}/acts.parquet").collect()}
    start = datetime.date(2008, 6, 26)
    known = {c for _, c, d, _ in acts if d < start}
    days = {(c, d) for _, c, d, _ in acts if c in known and 0 <= (d - start).days < 3650}
    assert sum(r.actual_gifts for r in got) == len(days)
    assert sum(r.givers for r in got if r.year == 3) == len(known)
    assert {r.year for r in got} == set(range(1, 11))
    assert 0.5 < sum(r.expected_gifts for r in got) / len(days) < 2


def test_contacts_get_one_spelling(spark, tmp_path):
    # Made-up records with the slips that typing brings.
    rows_in = [(1, " mr", " 1000 ", "Saint  Denis "), (2, "NA", "na", "NA"), (3, None, "", "  "), (4, "Mme", "2a004", "Évry")]
    (spark.createDataFrame(rows_in, "id long, prefix_id string, zip_code string, town_clean string")
     .selectExpr("*", "1 as active", "timestamp '2010-01-01' as created_at").write.parquet(str(tmp_path / "contacts.parquet")))
    got = {r.id: tuple(r)[1:4] for r in audit.contacts_ingest(spark, str(tmp_path), output=str(tmp_path / "clean")).collect()}
    assert got == {1: ("MR", "01000", "SAINT DENIS"), 2: (None, None, "NA"), 3: (None, None, None), 4: ("MME", "2A004", "ÉVRY")}


def test_calibrated_propensity_covers_all_targets(spark, sf001):
    got = R.calibrated_propensity(spark, sf001)
    assert got.count() == spark.read.parquet(f"{sf001}/targets.parquet").count()
    train = got.where("calibration = 1 and prob is not null").join(C.fold_assignment(spark, sf001), "contact_id")
    assert train.where("calibrated_prob not between 0 and 1").count() == 0
