import datetime as dt

import pytest

from ledgerflow.plans import clicks
from tests.helpers import assert_same, duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("job,sql", [
    (clicks.click_stats_job, clicks.CLICK_STATS_SQL),
    (clicks.click_stats_day_job, clicks.CLICK_STATS_DAY_SQL),
    (clicks.report_export_job, clicks.REPORT_EXPORT_SQL),
])
def test_matches_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


def test_worked_example(spark):
    d = dt.date(2017, 1, 1)
    links = spark.createDataFrame([(d, "hz", "a-b", 3), (d, "hz", "a--a", 2), (d, "hz", "z", 1), (d, "hz", "q", None)],
                                  "daystr date, cityname string, mark_type string, click_count bigint")
    buttons = spark.createDataFrame([(d, "hz", "noise", 5)],
                                    "day date, cityname string, classname string, click_count bigint")
    dictionary = spark.createDataFrame([(1, "p", "t", "hz", "A", "a"), (2, "p", "t", "hz", "B", "b"),
                                        (3, "p", "t", "hz", "C", "c"), (4, "p", "t", "cd", "X", "x")],
                                       "id bigint, purpose string, trigger string, cityname string, "
                                       "event_name string, mark_type string")
    got = sorted([(r.daystr, r.cityname, r.mark_type, r.event_name, r.click_count)
                  for r in clicks.click_stats(links, buttons, dictionary).collect()], key=str)
    assert got == sorted([(d, "hz", "a", "A", 7), (d, "hz", "b", "B", 3), (d, "hz", "c", "C", 0),
                          (d, "hz", "z", None, 1), (d, "hz", "q", None, None), (None, "cd", "x", "X", 0)],
                         key=str)


def test_replace_day_keeps_other_days(spark, scratch):
    d1, d2 = dt.date(2017, 1, 1), dt.date(2017, 1, 2)
    schema = "daystr date, cityname string, mark_type string, event_name string, click_count bigint"
    full = spark.createDataFrame([(d1, "hz", "a", "A", 1), (d2, "hz", "a", "A", 2)], schema)
    clicks.replace_all(full, f"{scratch}/stats", f"{scratch}/stage0")
    clicks.replace_day(spark.createDataFrame([(d2, "hz", "a", "A", 5)], schema), f"{scratch}/stats", d2,
                       f"{scratch}/stage1")
    got = sorted((r.daystr, r.click_count) for r in spark.read.parquet(f"{scratch}/stats").collect())
    assert got == [(d1, 1), (d2, 5)]
    clicks.replace_day(spark.createDataFrame([], schema), f"{scratch}/stats", d2, f"{scratch}/stage2")
    got = sorted((r.daystr, r.click_count) for r in spark.read.parquet(f"{scratch}/stats").collect())
    assert got == [(d1, 1)]


def test_export_sections_sorted(spark, sf_dir, scratch):
    sections = clicks.report_export_job(spark, sf_dir)
    clicks.export_report(sections, f"{scratch}/export")
    import glob
    back = []
    for f in sorted(glob.glob(f"{scratch}/export/section=all/part-*.csv")):
        back += spark.read.option("header", True).csv(f).collect()
    keys = [(r.daystr or "", r.cityname or "") for r in back]
    assert back and all(a[0] < b[0] or (a[0] == b[0] and a[1] >= b[1]) for a, b in zip(keys, keys[1:]))


def test_zero_fill_preserves_totals(spark, sf_dir):
    from pyspark.sql import functions as F
    from ledgerflow.sources.tables import read_table
    links, buttons, d = (read_table(spark, sf_dir, t) for t in ("link_clicks", "button_clicks", "buried_dict"))
    sums = clicks.click_totals(clicks.click_feed(links, buttons))
    filled = clicks.zero_fill(sums, d)
    assert filled.agg(F.sum("click_count")).first()[0] == sums.agg(F.sum("click_count")).first()[0]
    assert filled.where(F.col("click_count") == 0).count() > 0


def test_click_options(spark):
    d = dt.date(2017, 1, 1)
    links = spark.createDataFrame([(d, "hz", "a", 3)], "daystr date, cityname string, mark_type string, click_count bigint")
    buttons = spark.createDataFrame([], "day date, cityname string, classname string, click_count bigint")
    dictionary = spark.createDataFrame([(2, "p", "t", "hz", "A2", "a"), (1, "p", "t", "hz", "A1", "a"),
                                        (4, "p", "t", "cd", "X", "x")],
                                       "id bigint, purpose string, trigger string, cityname string, "
                                       "event_name string, mark_type string")
    plain = clicks.click_stats(links, buttons, dictionary, materialize=False)
    assert sorted((r.cityname, r.event_name) for r in plain.collect()) == [("cd", "X"), ("hz", "A1"), ("hz", "A2")]
    opt = clicks.click_stats(links, buttons, dictionary, materialize=False, drop_idle_cities=True, unique_labels=True)
    assert [(r.cityname, r.event_name, r.click_count) for r in opt.collect()] == [("hz", "A1", 3)]
