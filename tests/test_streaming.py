"""Streaming jobs over a feed that arrives in several files, with a stop and a restart."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from donorlens.streaming import feeds

from conftest import duck, rows


def _write_feed(src, folder, parts, repeat_rows=True):
    table = pq.read_table(f"{src}/acts.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("entered_at", "ascending"), ("id", "ascending")]))
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [table.slice(lo, hi - lo) for lo, hi in zip(bounds, bounds[1:])]
    if repeat_rows:
        # The last rows of each chunk arrive again at the start of the next one, as copies
        # re-sent across batch boundaries would.
        for i in range(1, parts):
            tail = chunks[i - 1].slice(max(0, chunks[i - 1].num_rows - 5), 5)
            chunks[i] = __import__("pyarrow").concat_tables([tail, chunks[i]])
    for i, c in enumerate(chunks):
        pq.write_table(c, f"{folder}/part-{i:03d}.parquet")
    return len(chunks)


def test_ingest_and_totals_survive_restart(spark, sf001, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    src_parts = tmp_path / "all"
    src_parts.mkdir()
    total = _write_feed(sf001, src_parts, 4)
    files = sorted(p.name for p in src_parts.iterdir())
    out = tmp_path / "out"
    # first run sees two files, then the job is started again over the full feed
    for name in files[:2]:
        (feed_dir / name).write_bytes((src_parts / name).read_bytes())
    q = feeds.start_gift_ingest(feeds.read_feed(spark, str(feed_dir), "acts", files_per_trigger=1),
                                str(out / "gifts"), str(out / "gifts_ck"))
    q.awaitTermination()
    for name in files[2:]:
        (feed_dir / name).write_bytes((src_parts / name).read_bytes())
    for _ in range(2):  # a second restart with nothing new must change nothing
        feeds.start_gift_ingest(feeds.read_feed(spark, str(feed_dir), "acts", files_per_trigger=1),
                                str(out / "gifts"), str(out / "gifts_ck")).awaitTermination()
    assert total == 4
    con = duck(sf001)
    gifts = spark.read.parquet(str(out / "gifts"))
    expect = con.execute("""select distinct id, contact_id, amount, act_date, upper(act_type_id), payment_method_id,
                            campaign_id, entered_at from acts""").fetchall()
    assert rows(gifts.select(*feeds.ACTS_COLUMNS).collect()) == rows(expect)
    totals = feeds.contact_totals(gifts)
    expect_t = con.execute("""with g as (select distinct * from acts) select contact_id, count(*),
        coalesce(sum(amount), 0), max(act_date), max(entered_at) from g group by 1""").fetchall()
    assert rows(totals.collect()) == rows(expect_t)


def test_solicitation_counts_restart_no_double_count(spark, sf001, tmp_path):
    out = str(tmp_path / "sol")
    a = feeds.streaming_solicitation_counts(spark, sf001, output=out).collect()
    b = feeds.streaming_solicitation_counts(spark, sf001, output=out).collect()
    assert rows(a) == rows(b)
    expect = duck(sf001).execute("""select campaign_id, channel_id, count(*), count(distinct contact_id)
                                    from actions group by 1, 2""").fetchall()
    assert rows(a) == rows(expect)


@pytest.mark.parametrize("late", ["acts", "actions"])
def test_campaign_returns_whichever_side_arrives_first(spark, data_root, tmp_path, late):
    # Half of one table arrives after everything else; the other table is complete from the start.
    source = f"{data_root}/odd"
    for name in ("acts", "actions"):
        folder = tmp_path / "feed" / f"{name}.parquet"
        folder.mkdir(parents=True)
        table = pq.read_table(f"{source}/{name}.parquet")
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half if name == late else None), folder / "part-0.parquet")
        if name == late:
            rest = table.slice(half)
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    first = feeds.streaming_campaign_returns(spark, feed, output=out).count()
    pq.write_table(rest, tmp_path / "feed" / f"{late}.parquet" / "part-1.parquet")
    expected = rows(duck(source).execute(feeds.STREAMING_CAMPAIGN_RETURNS_SQL).fetchall())
    assert first < len(expected)
    for _ in range(2):
        assert rows(feeds.streaming_campaign_returns(spark, feed, output=out).collect()) == expected


def test_default_state_folder_resumes(spark, sf001):
    # Without an output folder the job keeps its state below the session's checkpoint folder,
    # keyed by the source, so a second run resumes instead of counting again.
    first = rows(feeds.streaming_daily_gifts(spark, sf001).collect())
    assert rows(feeds.streaming_daily_gifts(spark, sf001).collect()) == first
    gifts = feeds.streaming_gift_ingest(spark, sf001)
    assert gifts.count() == gifts.select("id").distinct().count()


def test_a_folder_of_parts_gives_the_same_gifts_whatever_their_order(spark, sf001, tmp_path):
    # The part recorded first arrives last, months behind the others.
    parts = tmp_path / "acts.parquet"
    parts.mkdir()
    _write_feed(sf001, parts, 4)
    first = parts / "part-000.parquet"
    late = first.read_bytes()
    first.rename(tmp_path / "held-back")
    out = str(tmp_path / "out")
    assert feeds.streaming_gift_ingest(spark, str(tmp_path), output=out).count() > 0
    (parts / "part-late.parquet").write_bytes(late)
    got = feeds.streaming_gift_ingest(spark, str(tmp_path), output=out)
    assert rows(got.collect()) == rows(feeds.streaming_gift_ingest(spark, sf001, output=str(tmp_path / "single")).collect())
    totals = feeds.streaming_contact_totals(spark, str(tmp_path), output=str(tmp_path / "totals"))
    assert totals.selectExpr("sum(gifts)").first()[0] == got.count()
