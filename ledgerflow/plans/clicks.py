"""Daily click statistics of a rental site: per city and tracking code, from
two feeds, zero-filled for known codes and labelled with event names.

Compound codes (``xq12-dt3``) are split and every token gets the row's full
count. Sums are a three-key grouped aggregate with map-side combining; the
zero-fill grid is (days a city has sums) x (that city's dictionary codes), so
it is bounded by the dictionary, which is small and broadcast after a size
check. Text compares exactly: no trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.periods import as_date_col
from ledgerflow.operators.joins import bounded_broadcast
from ledgerflow.session import checkpointed
from ledgerflow.sources.tables import read_table

# Button codes reported next to the page links: IM and phone contact buttons,
# tenant and landlord submit buttons.
REPORTED_BUTTONS = ("info_im_m", "info_phone_m", "zuke_submit_uid", "yezhu_submit_uid")
REPORT_CITIES = ("hz", "sh", "nj", "sz")
STATS_COLUMNS = ["daystr", "cityname", "mark_type", "event_name", "click_count"]


def click_feed(link_clicks: DataFrame, button_clicks: DataFrame, day=None,
               buttons: tuple[str, ...] = REPORTED_BUTTONS) -> DataFrame:
    """Both feeds as (daystr, cityname, mark_type, click_count); repeated rows stay."""
    links = link_clicks.select("daystr", "cityname", "mark_type", "click_count")
    btns = button_clicks.where(F.col("classname").isin(*buttons)).select(
        F.col("day").alias("daystr"), "cityname", F.col("classname").alias("mark_type"), "click_count")
    if day is not None:
        d = as_date_col(day)
        links = links.where(F.col("daystr") == d)
        btns = btns.where(F.col("daystr") == d)
    return links.unionByName(btns)


def explode_codes(feed: DataFrame) -> DataFrame:
    """One row per '-'-separated token of ``mark_type``, empty tokens dropped;
    repeated tokens each carry the full count."""
    return feed.select("daystr", "cityname",
                       F.explode(F.array_remove(F.split(F.col("mark_type"), "-"), "")).alias("mark_type"),
                       "click_count")


def click_totals(feed: DataFrame) -> DataFrame:
    return explode_codes(feed).groupBy("daystr", "cityname", "mark_type").agg(
        F.sum("click_count").alias("click_count"))


def zero_fill(sums: DataFrame, dictionary: DataFrame, drop_idle_cities: bool = False) -> DataFrame:
    """Add count-0 rows for dictionary codes missing on a day their city has
    sums, and NULL-day rows for dictionary cities with no sums at all (unless
    ``drop_idle_cities``)."""
    pairs = bounded_broadcast(dictionary.select("cityname", "mark_type").distinct())
    city_days = sums.select("daystr", "cityname").distinct()
    grid = city_days.join(pairs, "cityname")
    zeros = grid.join(sums, ["daystr", "cityname", "mark_type"], "left_anti") \
        .select("daystr", "cityname", "mark_type", F.lit(0).cast("bigint").alias("click_count"))
    idle = pairs.join(city_days.select("cityname").distinct(), "cityname", "left_anti") \
        .select(F.lit(None).cast("date").alias("daystr"), "cityname", "mark_type",
                F.lit(0).cast("bigint").alias("click_count"))
    out = sums.unionByName(zeros)
    return out if drop_idle_cities else out.unionByName(idle)


def label(stats: DataFrame, dictionary: DataFrame, unique_labels: bool = False) -> DataFrame:
    """Event names by (city, code); a key listed twice repeats the row (or, with
    ``unique_labels``, takes the entry with the lowest id); unknown codes get NULL."""
    entries = dictionary.select("cityname", "mark_type", "event_name", "id")
    if unique_labels:
        entries = entries.groupBy("cityname", "mark_type").agg(F.min_by("event_name", "id").alias("event_name"))
    names = bounded_broadcast(entries.select("cityname", "mark_type", "event_name"))
    return stats.join(names, ["cityname", "mark_type"], "left").select(*STATS_COLUMNS)


def click_stats(link_clicks: DataFrame, button_clicks: DataFrame, dictionary: DataFrame, day=None,
                materialize: bool = True, drop_idle_cities: bool = False, unique_labels: bool = False) -> DataFrame:
    """The zero-filled, labelled daily click table (optionally of one day only).

    The sums feed the result, the zero-fill grid, the anti-join and the idle
    cities; with ``materialize`` they are computed once and checkpointed to the
    shared checkpoint folder instead of re-reading and re-exploding the feeds
    four times (and a lost executor cannot force a recomputation)."""
    sums = click_totals(click_feed(link_clicks, button_clicks, day))
    if materialize:
        sums = checkpointed(sums)
    return label(zero_fill(sums, dictionary, drop_idle_cities), dictionary, unique_labels)


def write_city_report(report: DataFrame, table_path: str) -> None:
    """Add the report's days to the report table; a day that is reported again replaces its earlier report."""
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("daystr").parquet(table_path))


def silent_codes(link_clicks: DataFrame, button_clicks: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Tracking codes that stopped reporting: for each dictionary code of a city the last day
    with clicks (NULL if none) and on how many days the city has reported since.

    Days on which the whole city was silent don't count, so a city without weekend
    reports isn't silent at weekends."""
    sums = checkpointed(click_totals(click_feed(link_clicks, button_clicks)).where(F.col("daystr").isNotNull()))
    newest_first = Window.partitionBy("cityname").orderBy(F.col("daystr").desc())
    days = sums.select("cityname", "daystr").distinct().select(
        "cityname", F.col("daystr").alias("last_day"), (F.row_number().over(newest_first) - 1).alias("_since"))
    last = sums.where(F.col("click_count") > 0).groupBy("cityname", "mark_type").agg(F.max("daystr").alias("last_day"))
    return (dictionary.select("cityname", "mark_type").distinct()
            .join(last, ["cityname", "mark_type"], "left")
            .join(days, ["cityname", "last_day"], "left")
            .join(days.groupBy("cityname").agg(F.count(F.lit(1)).alias("_all")), "cityname", "left")
            .select("cityname", "mark_type", "last_day",
                    F.coalesce("_since", "_all", F.lit(0)).cast("bigint").alias("silent_days")))


def replace_day(stats_day: DataFrame, table_path: str, day, staging_path: str) -> None:
    """Replace one day of a statistics table partitioned by ``daystr``.

    The day is computed first into ``staging_path`` and only then copied over
    the day's partition; other days are untouched, and a day that became empty
    is cleared (the partition is overwritten with no rows).
    """
    d = as_date_col(day)
    stats_day.where(F.col("daystr") == d).drop("daystr").write.mode("overwrite").parquet(staging_path)
    staged = stats_day.sparkSession.read.parquet(staging_path)
    label_day = day if isinstance(day, str) else day.isoformat()
    staged.write.mode("overwrite").parquet(f"{table_path}/daystr={label_day}")


def replace_all(stats: DataFrame, table_path: str, staging_path: str) -> None:
    """Replace the whole statistics table (computed into staging first)."""
    stats.write.mode("overwrite").parquet(staging_path)
    stats.sparkSession.read.parquet(staging_path).write.mode("overwrite").partitionBy("daystr").parquet(table_path)


def city_report(stats: DataFrame, layout: DataFrame) -> DataFrame:
    """Each city's daily report in its layout: every layout line (idx, cityname,
    event_name) for every day the city has statistics, with that day's rows of
    the same event name; unmatched lines get code '' and count 0."""
    days = stats.where(F.col("daystr").isNotNull()).select("cityname", "daystr").distinct()
    lines = bounded_broadcast(layout.select("idx", "cityname", "event_name")).join(days, "cityname")
    rows = stats.where(F.col("daystr").isNotNull()).select("cityname", "daystr", "event_name", "mark_type",
                                                           "click_count")
    rep = lines.join(rows, ["cityname", "daystr", "event_name"], "left")
    return rep.select("idx", "daystr", "cityname", F.coalesce("mark_type", F.lit("")).alias("mark_type"),
                      "event_name", F.coalesce("click_count", F.lit(0).cast("bigint")).alias("click_count"))


def report_sections(stats: DataFrame, day=None, cities: tuple[str, ...] = REPORT_CITIES) -> DataFrame:
    """Each row once in section 'all' and once in its city's section (for the
    report cities), ordered by day ascending then city descending within a section."""
    if day is not None:
        stats = stats.where(F.col("daystr") == as_date_col(day))
    city_section = F.when(F.col("cityname").isin(*cities), F.col("cityname"))
    sections = F.filter(F.array(F.lit("all"), city_section), lambda x: x.isNotNull())
    out = stats.select(F.explode(sections).alias("section"), *STATS_COLUMNS)
    # A global sort range-partitions the rows, so the 'all' section (every row)
    # is spread over many tasks instead of landing in one.
    return out.orderBy("section", F.col("daystr").asc(), F.col("cityname").desc())


def export_report(sections: DataFrame, path: str) -> None:
    """One folder per section of delimited text with a header, sorted within
    each section: the range-partitioned sort orders the part files too."""
    (sections.orderBy("section", F.col("daystr").asc(), F.col("cityname").desc())
     .write.mode("overwrite").partitionBy("section").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


# --------------------------------------------------------------------------- table-level jobs

def _inputs(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "link_clicks"), read_table(spark, tables_dir, "button_clicks"),
            read_table(spark, tables_dir, "buried_dict"))


def click_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_stats(*_inputs(spark, tables_dir))


def click_stats_day_job(spark: SparkSession, tables_dir: str, day: str = "2017-03-04") -> DataFrame:
    """One day's statistics (a Saturday, when one city reports nothing)."""
    return click_stats(*_inputs(spark, tables_dir), day=day)


def report_export_job(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    return report_sections(click_stats(*_inputs(spark, tables_dir)), day)


# --------------------------------------------------------------------------- SQL statements the tests compare with

def _click_stats_sql(day: str | None = None) -> str:
    link_day = f"AND daystr = DATE '{day}'" if day else ""
    button_day = f"AND day = DATE '{day}'" if day else ""
    return f"""
WITH feed AS (
  SELECT daystr, cityname, mark_type, click_count FROM link_clicks WHERE true {link_day}
  UNION ALL
  SELECT day AS daystr, cityname, classname AS mark_type, click_count FROM button_clicks
  WHERE classname IN ('info_im_m', 'info_phone_m', 'zuke_submit_uid', 'yezhu_submit_uid') {button_day}),
tok AS (SELECT daystr, cityname, unnest(string_split(mark_type, '-')) AS mark_type, click_count FROM feed),
sums AS (SELECT daystr, cityname, mark_type, CAST(sum(click_count) AS BIGINT) AS click_count
         FROM tok WHERE mark_type <> '' GROUP BY ALL),
dp AS (SELECT DISTINCT cityname, mark_type FROM buried_dict),
cd AS (SELECT DISTINCT daystr, cityname FROM sums),
zeros AS (SELECT cd.daystr, cd.cityname, dp.mark_type, CAST(0 AS BIGINT) AS click_count
          FROM cd JOIN dp ON cd.cityname = dp.cityname
          WHERE NOT EXISTS (SELECT 1 FROM sums s WHERE s.daystr = cd.daystr AND s.cityname = cd.cityname
                                                  AND s.mark_type = dp.mark_type)),
idle AS (SELECT CAST(NULL AS DATE) AS daystr, cityname, mark_type, CAST(0 AS BIGINT) AS click_count FROM dp
         WHERE cityname NOT IN (SELECT cityname FROM cd WHERE cityname IS NOT NULL)),
st AS (SELECT * FROM sums UNION ALL SELECT * FROM zeros UNION ALL SELECT * FROM idle)
SELECT st.daystr, st.cityname, st.mark_type, d.event_name, st.click_count
FROM st LEFT JOIN buried_dict d ON d.cityname = st.cityname AND d.mark_type = st.mark_type
"""


CLICK_STATS_SQL = _click_stats_sql()
CLICK_STATS_DAY_SQL = _click_stats_sql("2017-03-04")
REPORT_EXPORT_SQL = f"""
WITH s AS ({CLICK_STATS_SQL})
SELECT 'all' AS section, * FROM s
UNION ALL
SELECT cityname AS section, * FROM s WHERE cityname IN ('hz', 'sh', 'nj', 'sz')
"""


def silent_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silent_codes(*[read_table(spark, tables_dir, n) for n in ("link_clicks", "button_clicks", "buried_dict")])


SILENT_CODES_SQL = f"""
WITH s AS ({CLICK_STATS_SQL}),
last AS (SELECT cityname, mark_type, max(daystr) AS last_day FROM s WHERE click_count > 0 GROUP BY 1, 2),
days AS (SELECT DISTINCT cityname, daystr FROM s WHERE daystr IS NOT NULL)
SELECT d.cityname, d.mark_type, l.last_day,
       (SELECT count(*) FROM days WHERE days.cityname = d.cityname
        AND (l.last_day IS NULL OR days.daystr > l.last_day)) AS silent_days
FROM (SELECT DISTINCT cityname, mark_type FROM buried_dict) d LEFT JOIN last l USING (cityname, mark_type)
"""
