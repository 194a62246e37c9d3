"""Feature edge cases: date bounds, nulls, ties, copies and dirty codes."""

import datetime as dt

import pytest

from donorlens.operators import features as FT
from donorlens.operators import gifts as G
from donorlens.sources.tables import SCHEMAS

D = dt.date


def _df(spark, name, rows):
    schema = SCHEMAS[name]
    width = len(schema.fields)
    return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], schema)


@pytest.fixture(scope="module")
def tables(spark):
    # Donor rows made up for the test: ids, titles and postcodes are invented.
    targets = _df(spark, "targets", [(1, 1, 1, 50.0), (2, 1, 0, None), (3, 1, 1, 20.0), (4, 0, None, None),
                                     (5, 0, None, None), (6, 0, None, None), (7, 0, None, None)])
    # Contact 6 has no contact row; 'NA' is literal text.
    contacts = _df(spark, "contacts", [(1, "MR", "75011"), (2, "MME", "01000"), (3, "MLLE", "NA"),
                                       (4, None, None), (5, "DR", "2A004"), (7, "mr", "97400")])
    acts = _df(spark, "acts", [
        (1, 1, 10.0, D(2017, 6, 26), "PA", "PR", "C1"),
        (2, 1, 30.0, D(2017, 9, 1), "DO", "CH", "C1"),
        (3, 1, 80.0, D(2018, 6, 25), "DO", "CB", "C2"),
        (4, 2, 20.0, D(2013, 6, 26), "DO", "CH", "C1"),
        (5, 2, 40.0, D(2018, 6, 26), "PA", "PR", "C2"),
        (6, 4, 15.0, D(2017, 6, 25), "PA", None, None),
        (7, 5, None, D(2016, 6, 26), "DO", "CH", "C3"),
        (8, 6, 25.0, D(2013, 6, 25), "DO", "CH", "C1"),
        (9, 6, 35.0, D(2013, 6, 25), "DO", "CB", "C1"),
        (9, 6, 35.0, D(2013, 6, 25), "DO", "CB", "C1"),  # an exact copy: counts once
        (10, 99, 5.0, D(2018, 1, 1), "DO", "CH", "C1"),
    ])
    actions = _df(spark, "actions", [
        (1, "C1", D(2013, 6, 26)), (1, "C2", D(2013, 6, 27)), (1, "C2", D(2018, 7, 1)),
        (2, None, D(2015, 1, 1)), (3, "C1", D(2016, 1, 1)), (4, "C1", D(2012, 1, 1)),
        (5, "C3", D(2016, 6, 1)), (6, "C1", D(2014, 1, 1)),
    ])
    return targets, contacts, acts, actions


EXPECTED = {
    # id: days, frequency, avg, max, pay_met, is_pa, solicitations, reactions, campaign mean,
    #     zip_short, zip_dep, prefix_cat
    1: (1, 3, 40, 80, "CB", 1, 2, 2, 50, "75", "Ile de France", "male"),
    2: (0, 2, 30, 40, "PR", 0, 0, 1, 20, "01", "Auvergne Rhone Alpes", "female"),
    3: (0, 0, 0, 0, "missing", 0, 1, 0, 0, "missing", "Others", "female"),
    4: (366, 1, 15, 15, "missing", 0, None, 0, 0, "missing", "Others", "unknown"),
    5: (730, 0, 0, 0, "CH", 0, 1, 1, 0, "2A", "Others", "unknown"),
    6: (1827, 2, 30, 35, "CB", 0, 1, 0, 0, "missing", "Others", None),
    7: (0, 0, 0, 0, "missing", 0, None, 0, 0, "97", "Outre Mer", "male"),
}


def test_feature_table_edge_cases(spark, tables):
    targets, contacts, acts, actions = tables
    out = {r["contact_id"]: r for r in FT.feature_table(targets, contacts, acts, actions).collect()}
    assert sorted(out) == sorted(EXPECTED)
    for cid, exp in EXPECTED.items():
        r = out[cid]
        got = (round(r["recency"] * 365), r["frequency"], r["avgamount"], r["maxamount"], r["pay_met"],
               r["is_pa"], r["campaign_solicitations"], r["tw_number_of_campaign_reactions"],
               r["tw_average_campaign_donation"], r["zip_short"], r["zip_dep"], r["prefix_cat"])
        assert got == exp, cid


def test_feature_table_columns_and_nulls(spark, tables):
    feats = FT.feature_table(*tables)
    assert feats.columns == FT.FEATURE_COLUMNS
    prof = {r["column_name"]: r["null_count"] for r in FT.null_profile(feats).collect()}
    assert {c for c, n in prof.items() if n} == {"donation", "campaign_solicitations", "prefix_cat"}


def test_feature_table_ignores_partitioning(spark, tables):
    targets, contacts, acts, actions = tables
    a = sorted(FT.feature_table(targets, contacts, acts, actions).collect())
    b = sorted(FT.feature_table(targets.repartition(3), contacts.repartition(2), acts.repartition(5),
                                actions.repartition(4)).collect())
    assert a == b


def test_backtest_excludes_later_gifts(spark, tables):
    targets, _, acts, _ = tables
    r = {x["contact_id"]: x for x in G.rfm(targets, acts, until="2018-06-26").collect()}
    assert r[2]["frequency"] == 1 and r[2]["maxamount"] == 20.0  # the gift dated as_of is left out
    assert r[1]["frequency"] == 3


def test_category_levels_and_design(spark, tables):
    feats = FT.feature_table(*tables)
    levels = {(r["feature"], r["level"]): (r["indicator_name"], r["rows"])
              for r in FT.category_levels(feats).collect()}
    assert levels[("zip_dep", "Ile de France")] == ("zip_dep_Ile_de_France", 1)
    assert ("prefix_cat", None) not in levels
    design = FT.design_matrix(feats)
    row = {r["contact_id"]: r for r in design.df.collect()}
    assert row[1]["zip_dep_Ile_de_France"] == 1 and row[2]["zip_dep_Ile_de_France"] == 0
    assert row[6]["complete"] is False and row[1]["complete"] is True
    assert set(design.groups) == {"pay_met", "prefix_cat", "zip_dep"}


@pytest.mark.parametrize("zip_code,short,region", [
    ("75011", "75", "Ile de France"), (" 75011 ", " 7", "Others"), ("2A004", "2A", "Others"),
    ("1000", "10", "Grand Est"), ("00123", "00", "Pays de la Loire"), ("", "", "Others"),
    ("NA", "missing", "Others"), (None, "missing", "Others"), ("96000", "96", "Others"),
])
def test_postcode_regions(spark, zip_code, short, region):
    targets = _df(spark, "targets", [(1, 0)])
    contacts = _df(spark, "contacts", [(1, None, zip_code)])
    r = FT.contact_region(targets, contacts).first()
    assert (r["zip_short"], r["zip_dep"]) == (short, region)


@pytest.mark.parametrize("title,gender", [("MR", "male"), ("mr", "male"), ("Mme", "female"), ("MLLE", "female"),
                                          (" MR", "unknown"), ("MMME", "unknown"), ("DR", "unknown"),
                                          ("NA", "unknown"), (None, "unknown")])
def test_title_gender(spark, title, gender):
    targets = _df(spark, "targets", [(1, 0), (2, 0)])
    contacts = _df(spark, "contacts", [(1, title, None)])
    out = {r["contact_id"]: r["prefix_cat"] for r in FT.contact_gender(targets, contacts).collect()}
    assert out == {1: gender, 2: None}


def test_indicators_tell_any_levels_apart(spark):
    codes = ["CH", "ch", "C.H", "A B", "A_B", "`"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(codes)] + [(9, None)], "contact_id int, pay_met string")
    encoded, names = FT.one_hot(df, {"pay_met": sorted(codes)})
    assert len({n.lower() for n in names}) == len(codes)
    for row in encoded.collect():
        assert [row[n] for n in names] == [int(row.pay_met == c) if row.pay_met else None for c in sorted(codes)]
