"""Rule campaigns: calendars, the job log, running rules for run dates and backfills.

The job log holds one row per attempt of a rule on a run date. Every question
about it (what is due, what is still owed, the next attempt, the outcome of a
run) is a grouped aggregate or a join against small, fixed-size tables.

Running rules builds one lazy plan per rule (rule metadata is a small table
collected to the driver) and unions them, so a whole cycle is one Spark job;
:func:`execute_campaign` adds the bookkeeping of a real run: per-rule staging
with its real result, one posting per batch, and job-log rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.periods import (CYCLES, TUESDAY, as_date_col, due_cycles, expiry_bucket,
                                          parse_date, period_case, weekday_shard)
from ledgerflow.functions.scoring import entry_id, entry_type
from ledgerflow.operators.joins import bounded_broadcast
from ledgerflow.plans import ledger as ledger_ops
from ledgerflow.plans import rules as rule_ops
from ledgerflow.session import ensure_checkpoint_dir
from ledgerflow.sources.tables import read_table

log = logging.getLogger(__name__)

SUCCESS, FAILED = "0", "1"
CALCULATED, CALC_FAILED = "2", "3"
PREPARED, NOT_CALCULATED = "0", "1"
RUN_KEY = "run_date"
JOB_SCHEMA = ("job_id string, batch_id string, rule_id string, special_flag int, repetition int, data_date string, "
              "start_time timestamp_ntz, end_time timestamp_ntz, result string")


def job_id_of(rule_key: tuple[str, int], run_date: dt.date, attempt: int) -> str:
    return f"{run_date:%Y%m%d}{rule_key[0]}{rule_key[1]}{attempt:03d}"


def run_dates(job_log: DataFrame) -> DataFrame:
    """Distinct run dates of the job log as dates."""
    return job_log.select(F.to_date("data_date", "yyyyMMdd").alias(RUN_KEY)).distinct()


def period_bounds(job_log: DataFrame, quarter: str = "current") -> DataFrame:
    """Data period of every cycle for every run date in the job log, with the
    weekday shard of the day before the run date."""
    dates = run_dates(job_log).withColumn("cycle", F.explode(F.array(*[F.lit(c) for c in CYCLES])))
    start, end = period_case(F.col(RUN_KEY), F.col("cycle"), quarter)
    return dates.select(RUN_KEY, "cycle", start.alias("period_start"), end.alias("period_end"),
                        weekday_shard(F.date_sub(F.col(RUN_KEY), 1)).alias("shard"))


def calendar(job_log: DataFrame) -> DataFrame:
    """Every day from the smallest to the largest run date of the job log."""
    bounds = job_log.agg(F.min(F.to_date("data_date", "yyyyMMdd")).alias("a"),
                         F.max(F.to_date("data_date", "yyyyMMdd")).alias("b"))
    return bounds.select(F.explode(F.sequence("a", "b")).alias(RUN_KEY))


def due_cycle_rows(days: DataFrame, weekly_on: int = TUESDAY) -> DataFrame:
    return days.select(RUN_KEY, F.explode(due_cycles(F.col(RUN_KEY), weekly_on)).alias("cycle"))


def due_cycles_table(job_log: DataFrame, weekly_on: int = TUESDAY) -> DataFrame:
    """Which cycles fire on each calendar day of the run calendar."""
    return due_cycle_rows(calendar(job_log), weekly_on)


def next_attempt(job_log: DataFrame) -> DataFrame:
    """Next attempt number of each batch of rule runs."""
    return job_log.groupBy("batch_id").agg((F.max("repetition") + 1).cast("int").alias("next_attempt"))


def job_outcomes(job_log: DataFrame) -> DataFrame:
    """Final outcome of every (rule, flag, run date) from its attempts; an attempt
    without a finish is a failure."""
    ok = F.col("result") == SUCCESS
    return job_log.groupBy("rule_id", "special_flag", "data_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("job_id", "repetition").alias("last_job_id"),
        F.coalesce(F.bool_or(ok), F.lit(False)).alias("succeeded"),
        F.max(F.when(ok, F.col("end_time"))).alias("finished_at"),
    )


RUN_KEYS = ["rule_id", "special_flag", "data_date"]


def rule_run_summary(job_log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Daily monitoring of rule runs: every (rule, flag, run date) of the job log
    with its attempts and outcome, and what its jobs posted to the ledger
    (``bak2`` holds the posting job): entries, distinct trimmed customers and net
    points. A run that posted nothing shows zeros; entries of jobs missing from
    the log belong to no run.

    The job log (one row per attempt) is joined to the ledger after a size
    check, then customers are counted in two aggregations, per (run, customer)
    and then per run, both combined map-side: a run that posted a third of all
    entries is still spread over many tasks."""
    jobs = job_log.select("job_id", *RUN_KEYS).distinct()
    posted = (ledger.select(F.col("bak2").alias("job_id"), ledger_ops.tcust().alias("cust_no"), "points_val")
              .join(bounded_broadcast(jobs), "job_id"))
    per_cust = posted.groupBy(*RUN_KEYS, "cust_no").agg(F.count(F.lit(1)).alias("_e"), F.sum("points_val").alias("_p"))
    per_run = per_cust.groupBy(*RUN_KEYS).agg(F.sum("_e").alias("entries"), F.count("cust_no").alias("customers"),
                                              F.sum("_p").alias("points"))
    outcomes = job_log.groupBy(*RUN_KEYS).agg(
        F.count(F.lit(1)).alias("attempts"), F.coalesce(F.bool_or(F.col("result") == SUCCESS), F.lit(False))
        .alias("succeeded"))
    sums = per_run.select(*[F.col(k).alias(f"_{k}") for k in RUN_KEYS], "entries", "customers", "points")
    # NULL run keys form runs of their own, so they are matched null-safely.
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in RUN_KEYS])
    return outcomes.join(sums, cond, "left").select(
        *RUN_KEYS, "attempts", "succeeded",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("entries", "customers", "points")])


def succeeded_runs(job_log: DataFrame) -> DataFrame:
    return (job_log.where(F.col("result") == SUCCESS)
            .select("rule_id", "special_flag", F.to_date("data_date", "yyyyMMdd").alias(RUN_KEY)).distinct())


def pending_runs(rules: DataFrame, job_log: DataFrame, weekly_on: int = TUESDAY) -> DataFrame:
    """Rule runs still owed: active rules due on a run date of the log without a
    success, with the next attempt number (largest logged repetition + 1, or 1)."""
    due = due_cycle_rows(run_dates(job_log), weekly_on)
    active = rules.where(F.col("rule_state") == "0").select("rule_id", "special_flag",
                                                            F.trim("rule_cycle").alias("cycle"))
    owed = due.join(F.broadcast(active), "cycle").join(succeeded_runs(job_log),
                                                         ["rule_id", "special_flag", RUN_KEY], "left_anti")
    tries = job_log.groupBy("rule_id", "special_flag", F.to_date("data_date", "yyyyMMdd").alias(RUN_KEY)) \
        .agg(F.max("repetition").alias("_max"))
    return (owed.join(tries, ["rule_id", "special_flag", RUN_KEY], "left")
            .select("rule_id", "special_flag", RUN_KEY,
                    (F.coalesce(F.col("_max"), F.lit(0)) + 1).cast("int").alias("attempt")))


def backfill_rule_source(rules: DataFrame, props: DataFrame) -> DataFrame:
    """Each rule's source table copied up from its conditions: the largest
    ``source_table`` among them (any flag or state), else the rule's own."""
    src = props.groupBy("rule_id").agg(F.max("source_table").alias("_src"))
    return (rules.join(F.broadcast(src), "rule_id", "left")
            .select("rule_id", "special_flag", F.coalesce("_src", "source_table").alias("source_table")))


# --------------------------------------------------------------------------- running rules

@dataclass
class Sources:
    """Tables a campaign reads, by name (rules name their source table), and the
    blacklist prepared once for all rules."""
    tables: dict[str, DataFrame]
    black_list: DataFrame
    default: str = "deposit_flow"

    def __post_init__(self):
        self.blacklist_keys = rule_ops.prepare_blacklist(self.black_list)

    def facts(self, rule: rule_ops.Rule) -> DataFrame:
        return self.tables[rule.source or self.default]


def _award_entries(sources: Sources, rule: rule_ops.Rule, run_date, mode: str) -> DataFrame:
    aw = rule_ops.award(sources.facts(rule), rule, run_date, sources.blacklist_keys, mode=mode)
    return aw.select(F.lit(rule.rule_id).alias("rule_id"), F.lit(rule.special_flag).alias("special_flag"),
                     "cust_no", F.col("points").alias("points_val"), "item")


def select_rules(rules: DataFrame, props: DataFrame, cycle: str | None = None,
                 keys: list[tuple[str, int]] | None = None) -> list[rule_ops.Rule]:
    """Rules of a run: the active rules of a cycle, or the given keys whatever their state."""
    if keys is not None:
        return rule_ops.load_rules(rules, props, keys=keys)
    return rule_ops.load_rules(rules, props, cycle=cycle)


def unfinished(selected: list[rule_ops.Rule], job_log: DataFrame, run_date) -> list[rule_ops.Rule]:
    """Drop rules that already have a success for the run date (job log is small)."""
    d = parse_date(run_date) if isinstance(run_date, str) else run_date
    done = {(r["rule_id"], r["special_flag"]) for r in
            job_log.where((F.col("data_date") == d.strftime("%Y%m%d")) & (F.col("result") == SUCCESS))
            .select("rule_id", "special_flag").distinct().collect()}
    return [r for r in selected if r.key not in done]


def run_rules(sources: Sources, rules: DataFrame, props: DataFrame, job_log: DataFrame, run_date,
              cycle: str | None = None, keys: list[tuple[str, int]] | None = None,
              as_of=None, years: int = 1, mode: str = "float") -> DataFrame:
    """New award entries of one run: one row per entry with the rule key, trimmed
    customer, points, entry type and bucket. Finished rule runs are skipped."""
    todo = unfinished(select_rules(rules, props, cycle, keys), job_log, run_date)
    bucket = expiry_bucket(as_of if as_of is not None else run_date, years)
    parts = []
    # Aggregate-scored rules reading the same table by the same customer column
    # share one scan and one shuffle; row-scored rules run on their own.
    groups: dict[tuple[str, str], list[rule_ops.Rule]] = {}
    for r in todo:
        if r.per_row:
            parts.append(_award_entries(sources, r, run_date, mode))
        else:
            groups.setdefault((r.source or sources.default, r.customer_column), []).append(r)
    for (source, _), members in groups.items():
        aw = rule_ops.award_many(sources.tables[source], members, run_date, sources.blacklist_keys, mode=mode)
        parts.append(aw.select("rule_id", "special_flag", "cust_no", F.col("points").alias("points_val"),
                               F.lit("").alias("item")))
    if not parts:
        return _empty_entries(rules.sparkSession)
    entries = reduce(lambda a, b: a.unionByName(b), parts)
    return entries.select("rule_id", "special_flag", "cust_no", "points_val",
                          entry_type(F.col("points_val")).alias("points_type"), bucket.alias("validity"))


def _empty_entries(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "rule_id string, special_flag int, cust_no string, points_val bigint, "
                                     "points_type string, validity string")


def write_awards(facts: DataFrame, rule: rule_ops.Rule, run_date, black_list: DataFrame, path: str,
                 mode: str = "float") -> dict[str, int]:
    """Write one rule's awards to ``path``, a new location, and return how many rows its table
    held before and after the blacklisted customers were left out.

    Both numbers come from the scan that the awards need anyway. They cover the whole
    table, so the rule's period no longer limits what is read."""
    counts = Observation()
    kept = ledger_ops.without_blacklisted(facts, black_list, counts)
    rule_ops.award(kept, rule, run_date, None, mode=mode).write.mode("errorifexists").parquet(path)
    return counts.get


@dataclass
class CampaignResult:
    job_rows: DataFrame        # one job-log row per attempted rule
    posting: ledger_ops.Posting


def execute_campaign(spark: SparkSession, sources: Sources, rules: DataFrame, props: DataFrame,
                     job_log: DataFrame, balances: DataFrame, cust_info: DataFrame, ledger: DataFrame,
                     run_date, staging_path: str, batch_id: str, cycle: str | None = None,
                     keys: list[tuple[str, int]] | None = None, as_of=None, years: int = 1,
                     mode: str = "float", applied: DataFrame | None = None) -> CampaignResult:
    """Run rules with bookkeeping: each unfinished rule is staged on its own
    (its real result is logged; a failed rule's staged entries are discarded),
    then the batch is posted once. Staging rows carry rule key, run date and job id,
    so a rerun after a stop awards only rules without a success and never posts
    an entry twice (entry ids are deterministic). ``applied`` are the jobs that
    ``balances`` hold already, see :func:`ledger.applied_jobs`."""
    d = parse_date(run_date) if isinstance(run_date, str) else run_date
    todo = unfinished(select_rules(rules, props, cycle, keys), job_log, d)
    tries = {(r["rule_id"], r["special_flag"]): r["m"] for r in
             job_log.where(F.col("data_date") == d.strftime("%Y%m%d"))
             .groupBy("rule_id", "special_flag").agg(F.max("repetition").alias("m")).collect()}
    log_rows = []
    for rule in todo:
        attempt = int(tries.get(rule.key) or 0) + 1
        job_id = job_id_of(rule.key, d, attempt)
        start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        result = SUCCESS
        try:
            awards = _award_entries(sources, rule, d, mode)
            equal = Window.partitionBy("cust_no", "item").orderBy("points_val")
            staged = awards.withColumn("_nth", F.row_number().over(equal)).select(
                entry_id(F.lit(rule.rule_id), F.lit(rule.special_flag), F.lit(f"{d:%Y%m%d}"), F.col("cust_no"),
                         F.col("item"), F.col("_nth")).alias("sys_serial_no"),
                F.lit(f"{d:%Y%m%d}").alias("occur_date"), F.lit("000000").alias("occur_time"),
                entry_type(F.col("points_val")).alias("points_type"), "cust_no", "points_val",
                F.lit("0").alias("status"), F.lit(f"{d:%Y%m%d}000000").alias("timestamp"),
                F.lit(rule.rule_name).alias("remark"), F.lit(job_id).alias("bak2"), F.lit(rule.rule_id).alias("rule_id"), F.lit(rule.special_flag).alias("special_flag"))
            staged.write.mode("overwrite").parquet(f"{staging_path}/job_id={job_id}")
        except Exception:  # the rule's real result goes to the log; the batch goes on
            log.exception("rule %s %s failed for %s", rule.rule_id, rule.special_flag, d)
            result = FAILED
        end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        log_rows.append((job_id, batch_id, rule.rule_id, rule.special_flag, attempt, f"{d:%Y%m%d}", start, end,
                         result))
    jobs = spark.createDataFrame(log_rows, JOB_SCHEMA)
    ok_jobs = [r[0] for r in log_rows if r[-1] == SUCCESS]
    if ok_jobs:
        staged_all = spark.read.parquet(*[f"{staging_path}/job_id={j}" for j in ok_jobs])
    else:
        staged_all = spark.createDataFrame([], "sys_serial_no string, cust_no string, points_val bigint, "
                                               "bak2 string")
    posting = ledger_ops.post_awards(staged_all, balances, cust_info, sources.black_list,
                                     as_of if as_of is not None else d, years, ledger=ledger,
                                     tag=ok_jobs[0] if ok_jobs else batch_id, applied=applied)
    return CampaignResult(jobs, posting)


def ready_dates(start="2016-01-02", end="2018-01-01", spark: SparkSession | None = None) -> DataFrame:
    """Every date of a span, taken as prepared (when no readiness table is kept)."""
    return spark.range(1).select(F.explode(F.sequence(as_date_col(start), as_date_col(end))).alias(RUN_KEY))


def uncalculated(dates: DataFrame, rules: DataFrame, job_log: DataFrame, weekly_on: int = TUESDAY) -> DataFrame:
    """Prepared dates that still owe a successful job of some due active rule."""
    due = due_cycle_rows(dates, weekly_on)
    active = rules.where(F.col("rule_state") == "0").select("rule_id", "special_flag",
                                                            F.trim("rule_cycle").alias("cycle"))
    owed = due.join(F.broadcast(active), "cycle").join(succeeded_runs(job_log),
                                                         ["rule_id", "special_flag", RUN_KEY], "left_anti")
    return owed.select(RUN_KEY).distinct()


@dataclass
class BackfillPart:
    """Rules evaluated together, and the run dates they are owed for."""
    rules: list[rule_ops.Rule]
    dates: list[dt.date]
    awards: Callable[[], DataFrame]  # run_date, rule_id, special_flag, cust_no, points


def _rule_points(awards: DataFrame, rule: rule_ops.Rule) -> DataFrame:
    """A rule's awards summed per run date and customer."""
    return (awards.groupBy(RUN_KEY, "cust_no").agg(F.sum("points").alias("points")).where(F.col("points") != 0)
            .select(RUN_KEY, F.lit(rule.rule_id).alias("rule_id"), F.lit(rule.special_flag).alias("special_flag"),
                    "cust_no", "points"))


def backfill_parts(sources: Sources, rules: DataFrame, props: DataFrame, job_log: DataFrame, dates: DataFrame,
                   weekly_on: int = TUESDAY, mode: str = "float") -> list[BackfillPart]:
    """The work that the given run dates owe.

    The owed (run date, cycle) pairs are few (at most six per calendar day) and
    are collected to plan it. Facts are paired with run dates by an equi-join on the
    day against a small (run date, day) table (see :func:`rules.for_run_dates`), so a part
    is one plan whatever the number of dates. Rules of one cycle that score aggregates of
    the same table share a part. Only a rule whose gate comes before any period limit needs
    all rows for each date, and so one pass per date.
    """
    spark = rules.sparkSession
    owed: dict[str, list[dt.date]] = {}
    for r in due_cycle_rows(uncalculated(dates, rules, job_log, weekly_on), weekly_on).collect():
        owed.setdefault(r["cycle"], []).append(r[RUN_KEY])
    groups: dict[tuple, list[rule_ops.Rule]] = {}
    for rule in rule_ops.load_rules(rules, props) if owed else []:
        if owed.get(rule.rule_cycle):
            dated = next((c.date_column for c in rule.ordered() if c.date_column), None)
            shared = not rule.per_row and rule_ops.first_filter_precedes_gates(rule)
            groups.setdefault((rule.rule_cycle, rule.source or sources.default, rule.customer_column, dated)
                              if shared else rule.key, []).append(rule)

    def awards(members: list[rule_ops.Rule], run_days: list[dt.date]) -> DataFrame:
        first, facts = members[0], sources.facts(members[0])
        how = {"mode": mode, "quarter": "previous"}
        paired = rule_ops.for_run_dates(facts, first, spark.createDataFrame([(d,) for d in run_days], f"{RUN_KEY} date"),
                                        RUN_KEY, quarter="previous", max_days=len(run_days) * 366)
        if paired is None:
            return _rule_points(reduce(DataFrame.unionByName, [
                rule_ops.award(facts, first, d, sources.blacklist_keys, **how).withColumn(RUN_KEY, F.lit(d))
                for d in run_days]), first)
        if first.per_row:
            return _rule_points(rule_ops.award(paired, first, None, sources.blacklist_keys, run_key=RUN_KEY, **how), first)
        return rule_ops.award_many(paired, members, None, sources.blacklist_keys, run_key=RUN_KEY, **how) \
            .select(RUN_KEY, "rule_id", "special_flag", "cust_no", "points")

    return [BackfillPart(m, days, partial(awards, m, days)) for m in groups.values()
            for days in [sorted(owed[m[0].rule_cycle])]]


BACKFILL_SCHEMA = "run_date date, rule_id string, special_flag int, cust_no string, points bigint"


def backfill_awards(sources: Sources, rules: DataFrame, props: DataFrame, job_log: DataFrame,
                    dates: DataFrame, weekly_on: int = TUESDAY, mode: str = "float") -> DataFrame:
    """Awards of every due cycle for every given run date that still owes them, with
    the quarterly period taken as the quarter before the run date's. One row per
    (run_date, rule_id, special_flag, cust_no); :func:`execute_backfill` keeps the books too."""
    parts = backfill_parts(sources, rules, props, job_log, dates, weekly_on, mode)
    return reduce(DataFrame.unionByName, [p.awards() for p in parts],
                  rules.sparkSession.createDataFrame([], BACKFILL_SCHEMA))


@dataclass
class Backfill:
    awards: DataFrame     # as backfill_awards gives them, read back from the staging area
    job_rows: DataFrame   # one job-log row per rule and run date
    readiness: DataFrame  # the whole readiness table, computed dates marked


def execute_backfill(sources: Sources, rules: DataFrame, props: DataFrame, job_log: DataFrame, readiness: DataFrame,
                     staging_path: str, batch_id: str, weekly_on: int = TUESDAY, mode: str = "float") -> Backfill:
    """Compute all dates that are ready but not calculated, log a job for each rule and run
    date, and mark each date done, or failed when one of its rules failed.

    ``staging_path`` must be new to the batch. A failed part leaves no awards, and the
    others go on."""
    spark = rules.sparkSession
    now = lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    tries = {(r["rule_id"], r["special_flag"], r["data_date"]): r["m"] for r in
             job_log.groupBy("rule_id", "special_flag", "data_date").agg(F.max("repetition").alias("m")).collect()}
    dates = ready_run_dates(readiness)
    written, log_rows, failed = [], [], set()
    for k, part in enumerate(backfill_parts(sources, rules, props, job_log, dates, weekly_on, mode)):
        start, result = now(), SUCCESS
        try:
            part.awards().write.parquet(f"{staging_path}/part={k}")
            written.append(f"{staging_path}/part={k}")
        except Exception:  # the real result goes to the log; the other rules go on
            log.exception("backfill of rules %s failed", [r.key for r in part.rules])
            result = FAILED
            failed.update(part.dates)
        for rule, day in product(part.rules, part.dates):
            attempt = int(tries.get((*rule.key, f"{day:%Y%m%d}")) or 0) + 1
            log_rows.append((job_id_of(rule.key, day, attempt), batch_id, *rule.key, attempt, f"{day:%Y%m%d}", start, now(),
                             result))
    awards = spark.read.schema(BACKFILL_SCHEMA).parquet(*written) if written else spark.createDataFrame([], BACKFILL_SCHEMA)
    marks = mark_dates(dates, spark.createDataFrame([(d,) for d in failed], f"{RUN_KEY} date")) \
        .select(F.date_format(F.date_sub(RUN_KEY, 1), "yyyyMMdd").alias("data_date"), F.col("calculated").alias("_mark"))
    marked = readiness.join(F.broadcast(marks), "data_date", "left") \
        .withColumn("calculated", F.coalesce("_mark", "calculated")).select(*readiness.columns)
    return Backfill(awards, spark.createDataFrame(log_rows, JOB_SCHEMA), marked)


def ready_run_dates(readiness: DataFrame) -> DataFrame:
    """Run dates (the day after the data date) whose data is prepared but not calculated; failed dates stay out."""
    return readiness.where((F.col("prepared") == PREPARED) & (F.col("calculated") == NOT_CALCULATED)) \
        .select(F.date_add(F.to_date("data_date", "yyyyMMdd"), 1).alias(RUN_KEY)).distinct()


def mark_dates(dates: DataFrame, failed: DataFrame | None = None) -> DataFrame:
    """Readiness rows of computed dates: '2' calculated, or '3' where a rule failed."""
    out = dates.select(RUN_KEY, F.lit(CALCULATED).alias("calculated"))
    if failed is not None:
        bad = failed.select(RUN_KEY, F.lit(True).alias("_bad")).distinct()
        out = out.join(bad, RUN_KEY, "left").select(
            RUN_KEY, F.when(F.col("_bad"), F.lit(CALC_FAILED)).otherwise(F.col("calculated")).alias("calculated"))
    return out


# --------------------------------------------------------------------------- recalculation

def recalculate_awards(facts: DataFrame, rule: rule_ops.Rule, run_date, black_list: DataFrame, ledger: DataFrame,
                       job_log: DataFrame, mode: str = "float") -> DataFrame:
    """Customers whose points under a rule differ from what the ledger holds for that run date.

    Transactions may have been loaded late or more than once: rows that are equal but for
    ``load_ts`` and ``shard`` count once. Blacklisted customers are left alone."""
    d = parse_date(run_date) if isinstance(run_date, str) else run_date
    loads = [c for c in ("load_ts", "shard") if c in facts.columns]
    once = facts.groupBy(*[c for c in facts.columns if c not in loads]).agg(*[F.min(c).alias(c) for c in loads])
    due = rule_ops.award(once, rule, d, black_list, mode=mode).groupBy("cust_no").agg(F.sum("points").alias("_due"))
    jobs = job_log.where((F.col("rule_id") == rule.rule_id) & (F.col("special_flag") == rule.special_flag)
                         & (F.col("data_date") == f"{d:%Y%m%d}") & (F.col("result") == SUCCESS)) \
        .select(F.col("job_id").alias("bak2")).distinct()
    posted = (ledger.join(F.broadcast(jobs), "bak2", "left_semi").groupBy(ledger_ops.tcust().alias("cust_no"))
              .agg(F.sum("points_val").alias("_posted"))
              .join(rule_ops.blacklisted(black_list), "cust_no", "left_anti"))
    both = due.join(posted, "cust_no", "full").select(
        "cust_no", F.coalesce("_due", F.lit(0)).alias("points_due"), F.coalesce("_posted", F.lit(0)).alias("points_posted"))
    return both.withColumn("correction", F.col("points_due") - F.col("points_posted")).where(F.col("correction") != 0)


def correction_entries(corrections: DataFrame, rule: rule_ops.Rule, run_date, job_log: DataFrame,
                       batch_id: str) -> tuple[DataFrame, DataFrame]:
    """Staged entries for :func:`ledger.post_awards` that settle the corrections, and the row
    that logs them as one more successful job of the same rule and run date."""
    d = parse_date(run_date) if isinstance(run_date, str) else run_date
    last = job_log.where((F.col("rule_id") == rule.rule_id) & (F.col("special_flag") == rule.special_flag)
                         & (F.col("data_date") == f"{d:%Y%m%d}")).agg(F.max("repetition")).first()[0]
    attempt = int(last or 0) + 1
    job_id, now = job_id_of(rule.key, d, attempt), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entries = corrections.select(
        entry_id(F.lit(job_id), F.col("cust_no")).alias("sys_serial_no"), F.lit(f"{d:%Y%m%d}").alias("occur_date"),
        F.lit("000000").alias("occur_time"), entry_type(F.col("correction")).alias("points_type"), "cust_no",
        F.col("correction").alias("points_val"), F.lit("0").alias("status"),
        F.lit(f"{d:%Y%m%d}000000").alias("timestamp"), F.lit(rule.rule_name).alias("remark"), F.lit(job_id).alias("bak2"))
    return entries, corrections.sparkSession.createDataFrame(
        [(job_id, batch_id, *rule.key, attempt, f"{d:%Y%m%d}", now, now, SUCCESS)], JOB_SCHEMA)


# --------------------------------------------------------------------------- table-level jobs

def sources_from_tables(spark: SparkSession, tables_dir: str, names=("deposit_flow",)) -> Sources:
    return Sources({n: read_table(spark, tables_dir, n) for n in names}, read_table(spark, tables_dir, "black_list"))


def period_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_bounds(read_table(spark, tables_dir, "job_log"))


def due_cycles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return due_cycles_table(read_table(spark, tables_dir, "job_log"))


def next_attempt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_attempt(read_table(spark, tables_dir, "job_log"))


def job_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_outcomes(read_table(spark, tables_dir, "job_log"))


def rule_run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_run_summary(read_table(spark, tables_dir, "job_log"),
                            read_table(spark, tables_dir, "point_detail", ["bak2", "cust_no", "points_val"]))


def pending_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pending_runs(read_table(spark, tables_dir, "point_rule"), read_table(spark, tables_dir, "job_log"))


def backfill_rule_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill_rule_source(read_table(spark, tables_dir, "point_rule"),
                                read_table(spark, tables_dir, "point_prop"))


def run_rules_job(spark: SparkSession, tables_dir: str, run_date: str = "2018-01-01",
                  keys: tuple[tuple[str, int], ...] = (("PR6001", 0), ("PR6004", 0)), cycle: str | None = None,
                  years: int = 1, mode: str = "float") -> DataFrame:
    """Run a list of rules for a run date: the yearly deposit rule already
    succeeded and is skipped; the (inactive, looked up by key) interest rule runs."""
    return run_rules(sources_from_tables(spark, tables_dir), read_table(spark, tables_dir, "point_rule"),
                     read_table(spark, tables_dir, "point_prop"), read_table(spark, tables_dir, "job_log"),
                     run_date, cycle=cycle, keys=list(keys) if cycle is None else None, years=years, mode=mode)


def recalculate_awards_job(spark: SparkSession, tables_dir: str, rule_id: str = "PR5001", special_flag: int = 0,
                           run_date: str = "2018-01-01", mode: str = "float") -> DataFrame:
    """Corrections of the half-yearly rule for one run date."""
    rule = rule_ops.load_rule(read_table(spark, tables_dir, "point_rule"), read_table(spark, tables_dir, "point_prop"),
                              rule_id, special_flag)
    return recalculate_awards(read_table(spark, tables_dir, rule.source or "deposit_flow"), rule, run_date,
                              read_table(spark, tables_dir, "black_list"), read_table(spark, tables_dir, "point_detail"),
                              read_table(spark, tables_dir, "job_log"), mode)


def counted_awards_job(spark: SparkSession, tables_dir: str, rule_id: str = "PR2002", special_flag: int = 0,
                       run_date: str = "2017-04-11") -> DataFrame:
    """One run of the weekly average-amount rule in figures: transactions before and after the
    exclusion of blacklisted customers, and the customers and points awarded."""
    found = rule_ops.load_rules(read_table(spark, tables_dir, "point_rule"), read_table(spark, tables_dir, "point_prop"),
                                keys=[(rule_id, special_flag)])
    path = f"{ensure_checkpoint_dir(spark)}/awards-{uuid.uuid4().hex}"
    if not found:
        return spark.createDataFrame([], "rows_before bigint, rows_after bigint, customers bigint, points bigint")
    counts = write_awards(read_table(spark, tables_dir, found[0].source or "deposit_flow"), found[0], run_date,
                          read_table(spark, tables_dir, "black_list"), path)
    return spark.read.parquet(path).agg(
        F.lit(counts["rows_before"]).cast("bigint").alias("rows_before"), F.lit(counts["rows_after"]).cast("bigint").alias("rows_after"),
        F.count_distinct("cust_no").alias("customers"), F.coalesce(F.sum("points"), F.lit(0)).alias("points"))


# --------------------------------------------------------------------------- SQL statements the tests compare with

COUNTED_AWARDS_SQL = f"""
SELECT e.rows_before, e.rows_after, count(DISTINCT a.cust_no) AS customers, CAST(coalesce(sum(a.points), 0) AS BIGINT) AS points
FROM ({ledger_ops.EXCLUSION_COUNTS_SQL}) e LEFT JOIN ({rule_ops.AWARD_PER_CUSTOMER_SQL}) a ON true GROUP BY ALL
"""

PERIOD_BOUNDS_SQL = """
WITH d AS (SELECT DISTINCT strptime(data_date, '%Y%m%d')::DATE AS r FROM job_log),
c AS (SELECT unnest(['1','2','3','4','5','6']) AS cycle)
SELECT r AS run_date, cycle,
  CASE cycle WHEN '1' THEN r - 1
             WHEN '2' THEN (date_trunc('week', r) - INTERVAL 7 DAY)::DATE
             WHEN '3' THEN (date_trunc('month', r) - INTERVAL 1 MONTH)::DATE
             WHEN '4' THEN date_trunc('quarter', r)::DATE
             WHEN '5' THEN (make_date(year(r), CASE WHEN month(r) <= 6 THEN 1 ELSE 7 END, 1) - INTERVAL 6 MONTH)::DATE
             ELSE make_date(year(r) - 1, 1, 1) END AS period_start,
  CASE cycle WHEN '1' THEN r - 1
             WHEN '2' THEN (date_trunc('week', r) - INTERVAL 1 DAY)::DATE
             WHEN '3' THEN (date_trunc('month', r) - INTERVAL 1 DAY)::DATE
             WHEN '4' THEN (date_trunc('quarter', r) + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE
             WHEN '5' THEN (make_date(year(r), CASE WHEN month(r) <= 6 THEN 1 ELSE 7 END, 1) - INTERVAL 1 DAY)::DATE
             ELSE make_date(year(r) - 1, 12, 31) END AS period_end,
  lpad(CAST(dayofweek(r - 1) + 1 AS VARCHAR), 2, '0') AS shard
FROM d, c
"""

DUE_CYCLES_SQL = """
WITH b AS (SELECT min(strptime(data_date, '%Y%m%d'))::DATE AS a, max(strptime(data_date, '%Y%m%d'))::DATE AS z
           FROM job_log),
days AS (SELECT unnest(generate_series(a, z, INTERVAL 1 DAY))::DATE AS d FROM b),
c AS (SELECT unnest(['1','2','3','4','5','6']) AS cycle)
SELECT d AS run_date, cycle FROM days, c
WHERE cycle = '1'
   OR (cycle = '2' AND dayofweek(d) = 2)
   OR (cycle = '3' AND day(d) = 1)
   OR (cycle = '4' AND day(d) = 1 AND month(d) IN (1, 4, 7, 10))
   OR (cycle = '5' AND day(d) = 1 AND month(d) IN (1, 7))
   OR (cycle = '6' AND day(d) = 1 AND month(d) = 1)
"""

NEXT_ATTEMPT_SQL = "SELECT batch_id, CAST(max(repetition) + 1 AS INTEGER) AS next_attempt FROM job_log GROUP BY 1"

JOB_OUTCOMES_SQL = """
SELECT rule_id, special_flag, data_date, count(*) AS attempts, arg_max(job_id, repetition) AS last_job_id,
       bool_or(result = '0') AS succeeded, max(CASE WHEN result = '0' THEN end_time END) AS finished_at
FROM job_log GROUP BY 1, 2, 3
"""

RULE_RUN_SUMMARY_SQL = """
WITH j AS (SELECT DISTINCT job_id, rule_id, special_flag, data_date FROM job_log),
o AS (SELECT rule_id, special_flag, data_date, count(*) AS attempts, coalesce(bool_or(result = '0'), false) AS succeeded
      FROM job_log GROUP BY 1, 2, 3),
p AS (SELECT j.rule_id, j.special_flag, j.data_date, count(*) AS entries, count(DISTINCT trim(d.cust_no)) AS customers,
             sum(d.points_val) AS points
      FROM point_detail d JOIN j ON d.bak2 = j.job_id GROUP BY 1, 2, 3)
SELECT o.rule_id, o.special_flag, o.data_date, o.attempts, o.succeeded,
       CAST(coalesce(p.entries, 0) AS BIGINT) AS entries, CAST(coalesce(p.customers, 0) AS BIGINT) AS customers,
       CAST(coalesce(p.points, 0) AS BIGINT) AS points
FROM o LEFT JOIN p ON o.rule_id IS NOT DISTINCT FROM p.rule_id AND o.special_flag IS NOT DISTINCT FROM p.special_flag
                  AND o.data_date IS NOT DISTINCT FROM p.data_date
"""

BACKFILL_RULE_SOURCE_SQL = """
SELECT r.rule_id, r.special_flag, coalesce(p.s, r.source_table) AS source_table
FROM point_rule r LEFT JOIN (SELECT rule_id, max(source_table) AS s FROM point_prop GROUP BY 1) p USING (rule_id)
"""

PENDING_RUNS_SQL = """
WITH d AS (SELECT DISTINCT strptime(data_date, '%Y%m%d')::DATE AS run_date FROM job_log),
due AS (
  SELECT run_date, cycle FROM d, (SELECT unnest(['1','2','3','4','5','6']) AS cycle) c
  WHERE cycle = '1' OR (cycle = '2' AND dayofweek(run_date) = 2) OR (cycle = '3' AND day(run_date) = 1)
     OR (cycle = '4' AND day(run_date) = 1 AND month(run_date) IN (1, 4, 7, 10))
     OR (cycle = '5' AND day(run_date) = 1 AND month(run_date) IN (1, 7))
     OR (cycle = '6' AND day(run_date) = 1 AND month(run_date) = 1)),
owed AS (
  SELECT r.rule_id, r.special_flag, due.run_date FROM due JOIN point_rule r ON trim(r.rule_cycle) = due.cycle
  WHERE r.rule_state = '0' AND NOT EXISTS (
    SELECT 1 FROM job_log j WHERE j.rule_id = r.rule_id AND j.special_flag = r.special_flag
      AND j.data_date = strftime(due.run_date, '%Y%m%d') AND j.result = '0'))
SELECT o.rule_id, o.special_flag, o.run_date,
       CAST(coalesce((SELECT max(repetition) FROM job_log j WHERE j.rule_id = o.rule_id
                      AND j.special_flag = o.special_flag AND j.data_date = strftime(o.run_date, '%Y%m%d')), 0) + 1
            AS INTEGER) AS attempt
FROM owed o
"""

# PR6001 already succeeded on 2018-01-01 and is skipped; PR6004 (interest,
# trans_code = 'I001', sum >= 100, scored 100,1,20 over 2017) runs.
RUN_RULES_SQL = """
WITH g AS (
  SELECT trim(cust_no) AS cust_no, sum(trans_amt) AS m FROM deposit_flow
  WHERE trans_dt BETWEEN DATE '2017-01-01' AND DATE '2017-12-31' AND trim(trans_code) = 'I001'
    AND starts_with(trim(cust_no), '10')
  GROUP BY 1)
SELECT 'PR6004' AS rule_id, 0 AS special_flag, cust_no, CAST(least(trunc(m / 100), 20) AS BIGINT) AS points_val,
       CASE WHEN trunc(m / 100) >= 0 THEN '0004' ELSE '1005' END AS points_type, '20191231' AS validity
FROM g
WHERE m >= 100 AND trunc(m / 100) <> 0
  AND cust_no NOT IN (SELECT trim(cust_no) FROM black_list WHERE cust_no IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM job_log WHERE rule_id = 'PR6004' AND special_flag = 0
                  AND data_date = '20180101' AND result = '0')
"""
