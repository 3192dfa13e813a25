"""The points ledger and balance table: posting, clearing, clamping, reversal.

The ledger is an append-only table of signed entries and is the record;
balances, one row per (customer, bucket), derive from it. Every function here
is a pure function from DataFrames to new DataFrames. The ``commit_*`` helpers
write the result in a rerun-safe order: ledger entries first (appends are
idempotent because entry ids are deterministic and anti-joined against the
ledger), then the new balance snapshot to a NEW location, never over a path
that is being read.

Upserts are computed with one grouped aggregate over the union of old rows and
deltas instead of a full outer join: partial aggregation keeps hot customers
cheap and no side has to fit in memory.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.periods import as_date_col, expiry_bucket
from ledgerflow.functions.scoring import AWARD, DEDUCTION, entry_id, entry_type
from ledgerflow.functions.text import keep_han, strip_han
from ledgerflow.operators.joins import bounded_broadcast
from ledgerflow.session import ensure_checkpoint_dir
from ledgerflow.sources.buckets import read_buckets, write_buckets
from ledgerflow.sources.snapshots import read_or_build, read_snapshot, staged, write_snapshot
from ledgerflow.sources.tables import read_table

CLEAR_TYPES = ("1", "2")  # unpaid loan interest, overdue loan
SUCCESS = "0"
REVERSED = "2"  # job_log result for a job whose awards were reversed
COUNTED = (SUCCESS, REVERSED)  # a reversed job's awards count, and so do the entries that take them back
BALANCE_KEY = ["cust_no", "validity"]
BALANCE_COLUMNS = ["cust_no", "validity", "cust_name", "points_val"]
LEDGER_COLUMNS = ["sys_serial_no", "occur_date", "occur_time", "points_type", "cust_no", "points_val", "status",
                  "timestamp", "remark", "bak2", "validity"]
ENTRY_COLUMNS = ["sys_serial_no", "reverses_id", "cust_no", "validity", "points_val", "points_type", "kind"]


def tcust(col: str = "cust_no") -> Column:
    """Customer number with surrounding blanks removed (trailing blanks never split a customer)."""
    return F.trim(F.col(col))


# --------------------------------------------------------------------------- customers

def latest_cust_info(cust_info: DataFrame) -> DataFrame:
    """Newest version of each customer: latest ``cre_dt`` (NULL last), ties to the
    smallest ``cust_name`` in code-point order (NULL last).

    A min over an ordering struct is a partially aggregated grouping, so a
    customer with many versions never needs one task to sort them.
    """
    order = F.struct(
        F.col("cre_dt").isNull().alias("k1"),
        (-F.datediff(F.col("cre_dt"), F.lit(dt.date(1970, 1, 1)))).alias("k2"),
        F.col("cust_name").isNull().alias("k3"),
        F.col("cust_name").alias("k4"),
        F.col("cust_name").alias("name"),
        F.col("cre_dt").alias("cre_dt"),
    )
    best = cust_info.groupBy(tcust().alias("cust_no")).agg(F.min(order).alias("b"))
    return best.select("cust_no", F.col("b.name").alias("cust_name"), F.col("b.cre_dt").alias("cre_dt"))


def blacklist_action(black_list: DataFrame, clear_types: tuple[str, ...] = CLEAR_TYPES) -> DataFrame:
    """One action per blacklisted customer: 'clear' if any entry has a clearing
    type, else 'noincrease' (other types and NULL)."""
    clears = F.coalesce(F.trim(F.col("black_type")).isin(*clear_types), F.lit(False))
    return (black_list.groupBy(tcust().alias("cust_no"))
            .agg(F.bool_or(clears).alias("_c"))
            .select("cust_no", F.when(F.col("_c"), F.lit("clear")).otherwise(F.lit("noincrease")).alias("action")))


def blacklisted_keys(black_list: DataFrame) -> DataFrame:
    return black_list.select(tcust().alias("cust_no")).where(F.col("cust_no").isNotNull()).distinct()


def split_name_scripts(cust_info: DataFrame) -> DataFrame:
    """Split each name into its Han part (U+4E00..U+9FA5 except 牌, "brand") and the
    rest (Han characters, 牌 included, and ASCII parentheses removed)."""
    name = F.col("cust_name")
    return cust_info.select("cust_no", "cust_name", keep_han(name).alias("han"), strip_han(name).alias("other"))


# --------------------------------------------------------------------------- ledger

def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Net points per trimmed customer over all entries, negative ones included."""
    return ledger.groupBy(tcust().alias("cust_no")).agg(F.sum("points_val").alias("points_val"))


def exclusion_counts(facts: DataFrame, black_list: DataFrame) -> DataFrame:
    """Rows before and after removing blacklisted customers, in one pass over the
    facts (the blacklist keys are broadcast after a size check)."""
    keys = bounded_broadcast(blacklisted_keys(black_list).withColumn("_hit", F.lit(True)))
    joined = facts.select(tcust().alias("cust_no")).join(keys, "cust_no", "left")
    return joined.agg(F.count(F.lit(1)).alias("rows_before"),
                      F.count_if(F.col("_hit").isNull()).alias("rows_after"))


def without_blacklisted(rows: DataFrame, black_list: DataFrame, counts: Observation | None = None) -> DataFrame:
    """``rows`` of customers that are not on the blacklist.

    ``counts`` receives ``rows_before`` and ``rows_after`` from the job that reads the
    result, so the numbers of :func:`exclusion_counts` take no scan of their own."""
    keys = bounded_broadcast(blacklisted_keys(black_list).select(F.col("cust_no").alias("_listed")))
    if counts is None:
        return rows.join(keys, tcust() == F.col("_listed"), "left_anti")
    return rows.join(keys, tcust() == F.col("_listed"), "left") \
        .observe(counts, F.count(F.lit(1)).alias("rows_before"), F.count_if(F.col("_listed").isNull()).alias("rows_after")) \
        .where(F.col("_listed").isNull()).drop("_listed")


def counted_jobs(job_log: DataFrame) -> DataFrame:
    """Ids of the jobs whose entries count in customers' points."""
    return job_log.where(F.col("result").isin(*COUNTED)).select("job_id").distinct()


def discard_failed_entries(ledger: DataFrame, job_log: DataFrame) -> DataFrame:
    """Drop entries written by jobs that failed or never finished. Entries of
    unknown and of reversed jobs stay. Ids compare as strings, so neighbouring ids never match."""
    failed = job_log.where(~F.col("result").isin(*COUNTED)).select(F.col("job_id").alias("bak2")).distinct()
    return ledger.join(bounded_broadcast(failed), "bak2", "left_anti").select(*ledger.columns)


def new_entries(ledger: DataFrame, staged: DataFrame, key: str = "sys_serial_no") -> DataFrame:
    """Staged entries whose id is not in the ledger yet, each id once.

    The staged side is small: its ids are broadcast (after a size check) to
    find the few ledger ids that collide, so the ledger is scanned but not
    shuffled.
    """
    staged_ids = bounded_broadcast(staged.select(key).distinct())
    present = ledger.select(key).join(staged_ids, key, "left_semi")
    return staged.dropDuplicates([key]).join(present, key, "left_anti").select(*staged.columns)


def append_ledger(ledger: DataFrame, staged: DataFrame, key: str = "sys_serial_no") -> DataFrame:
    """The ledger after appending the staged entries, no id twice."""
    return ledger.unionByName(new_entries(ledger, staged, key), allowMissingColumns=True)


def append_once(rows: DataFrame, path: str, key: str = "sys_serial_no") -> None:
    """Append rows to a stored table, leaving out those whose id it holds.

    They are computed once, into a staging area that is empty again afterwards."""
    known = read_snapshot(rows.sparkSession, path)
    with staged(rows) as ready:
        new = ready.dropDuplicates([key]) if known is None else new_entries(known.select(key), ready, key)
        new.write.mode("append").parquet(path)


def complete_entries(entries: DataFrame, as_of, job_id: str, remark: str) -> DataFrame:
    """Entries of a balance change with all ledger columns; the job id makes them count in the reconciliation."""
    day = F.date_format(as_date_col(as_of), "yyyyMMdd")
    return entries.withColumns({
        "occur_date": day, "occur_time": F.lit("000000"), "status": F.lit("0"), "remark": F.lit(remark),
        "timestamp": F.concat(day, F.lit("000000")), "bak2": F.lit(job_id)}).select(*LEDGER_COLUMNS)


def finished_job(spark: SparkSession, job_id: str, kind: str, as_of) -> DataFrame:
    """The job-log row of a successful run that belongs to no rule, so that its entries count as posted."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return spark.range(1).select(
        F.lit(job_id).alias("job_id"), F.lit(job_id).alias("batch_id"), F.lit(kind).alias("rule_id"),
        F.lit(0).alias("special_flag"), F.lit(1).alias("repetition"),
        F.date_format(as_date_col(as_of), "yyyyMMdd").alias("data_date"), F.lit(now).cast("timestamp_ntz").alias("start_time"),
        F.lit(now).cast("timestamp_ntz").alias("end_time"), F.lit(SUCCESS).alias("result"))


# --------------------------------------------------------------------------- balances

def normalise_balances(balances: DataFrame) -> DataFrame:
    """Balances keyed by (trimmed customer, bucket); rows that collide after
    trimming are added up."""
    return (balances.groupBy(tcust().alias("cust_no"), F.col("validity"))
            .agg(F.min("cust_name").alias("cust_name"), F.sum("points_val").alias("points_val")))


def merge_balances(balances: DataFrame, deltas: DataFrame, names_from_deltas: bool = True) -> DataFrame:
    """Upsert ``deltas`` (cust_no, validity, cust_name, points_val) into ``balances``.

    A matching key adds the points and takes the delta's name, even NULL (unless
    ``names_from_deltas`` is False); a new key is inserted; untouched rows stay.
    Total points out = total in + total of deltas.
    """
    old = balances.select(tcust().alias("cust_no"), "validity", "cust_name", "points_val",
                          F.lit(0).alias("_src"))
    new = deltas.select(tcust().alias("cust_no"), "validity", "cust_name", "points_val",
                        F.lit(1).alias("_src"))
    both = old.unionByName(new)
    # The name comes from the delta row when there is one (or from the old row
    # when names are kept), even when that name is NULL.
    # A key has one old row and at most one delta, so the per-key list is tiny;
    # collecting it keeps the aggregate hash-based (a string max_by would force
    # a sort of the whole balance table).
    prefer = F.col("_src") if names_from_deltas else -F.col("_src")
    pick = F.array_max(F.collect_list(F.struct(prefer.alias("p"), F.col("cust_name").alias("n"))))
    return both.groupBy("cust_no", "validity").agg(
        pick["n"].alias("cust_name"), F.sum("points_val").alias("points_val"))


def merge_by_key(balances: DataFrame, deltas: DataFrame, names_from_deltas: bool = True) -> DataFrame:
    """:func:`merge_balances` for a normalised balance table, as a join on its key.

    Balances from :func:`read_balances` stay where they are, however many deltas
    there are: only the deltas are shuffled, to the buckets that they belong to.
    """
    # One posting often has one validity for all. Taken as a maximum it stays a column to Spark, and so a part of the join's key.
    new = deltas.groupBy(tcust().alias("cust_no"), F.col("validity").alias("_validity")).agg(F.max("validity").alias("validity"), F.struct(
        F.array_max(F.collect_list(F.struct("cust_name")))["cust_name"].alias("name"), F.sum("points_val").alias("points")).alias("_delta"))
    name = F.when(F.col("_delta").isNotNull() & (F.lit(names_from_deltas) | F.col("points_val").isNull()), F.col("_delta.name")) \
        .otherwise(F.col("cust_name"))
    points = F.coalesce("points_val", F.lit(0)) + F.coalesce("_delta.points", F.lit(0))
    return balances.join(new, BALANCE_KEY, "full").select(*BALANCE_KEY, name.alias("cust_name"), points.alias("points_val"))


def read_balances(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """Balances that :func:`commit_posting` wrote in ``buckets`` buckets."""
    return read_buckets(spark, path, BALANCE_KEY, buckets)


def merge_small_deltas(balances: DataFrame, deltas: DataFrame, names_from_deltas: bool = True,
                       max_keys: int = 2_000_000) -> DataFrame:
    """:func:`merge_balances` for a normalised balance table (one row per trimmed
    key, as every snapshot this module writes) and a small set of deltas.

    The delta keys are broadcast (after a size check): balance rows without a
    delta pass through untouched and the few rows with one are merged with the
    deltas, so the balance table is scanned but never shuffled. Too many delta
    keys fall back to :func:`merge_by_key`.
    """
    keys = deltas.select(tcust().alias("cust_no"), "validity").distinct()
    if keys.limit(max_keys + 1).count() > max_keys:
        return merge_by_key(balances, deltas, names_from_deltas)
    keys = F.broadcast(keys)
    b = balances.select(tcust().alias("cust_no"), "validity", "cust_name", "points_val")
    touched = b.join(keys, ["cust_no", "validity"], "left_semi")
    untouched = b.join(keys, ["cust_no", "validity"], "left_anti")
    return untouched.unionByName(merge_balances(touched, deltas, names_from_deltas).select(*BALANCE_COLUMNS))


def ledger_deltas(ledger: DataFrame, cust_info: DataFrame | None) -> DataFrame:
    """Ledger entries summed per (trimmed customer, bucket), named after the
    customer's newest master record (NULL if none)."""
    sums = ledger.groupBy(tcust().alias("cust_no"), F.col("validity")).agg(F.sum("points_val").alias("points_val"))
    if cust_info is None:
        return sums.withColumn("cust_name", F.lit(None).cast("string"))
    names = latest_cust_info(cust_info).select("cust_no", "cust_name")
    return sums.join(names, "cust_no", "left")


def clamp_balances(balances: DataFrame, tag: str) -> tuple[DataFrame, DataFrame]:
    """Raise negative balances to zero. Returns (new balances, adjustment entries):
    one ``+|old|`` entry per raised row so the ledger still reconciles. ``tag``
    names this run: entry ids follow from it, so each run needs its own."""
    cols = balances.columns
    new = balances.withColumn("points_val", F.when(F.col("points_val") < 0, F.lit(0).cast("bigint"))
                              .otherwise(F.col("points_val"))).select(*cols)
    adj = (balances.where(F.col("points_val") < 0)
           .select(entry_id(F.lit("adjustment"), F.lit(tag), F.col("cust_no"), F.col("validity")).alias("sys_serial_no"),
                   F.lit(None).cast("string").alias("reverses_id"), F.col("cust_no"), F.col("validity"),
                   (-F.col("points_val")).alias("points_val"), F.lit(AWARD).alias("points_type"),
                   F.lit("adjustment").alias("kind")))
    return new, adj


def clear_blacklisted(balances: DataFrame, black_list: DataFrame, tag: str) -> tuple[DataFrame, DataFrame]:
    """Zero every non-zero bucket of customers whose blacklist entries call for
    clearing. Returns (new balances, clearing entries); entries and balances come
    from the same snapshot, so balance + entry = 0 for every entry. ``tag`` names
    this run: entry ids follow from it, so each run needs its own."""
    cleared = blacklist_action(black_list).where(F.col("action") == "clear").select(
        F.col("cust_no").alias("_ck"), F.lit(True).alias("_clear"))
    cols = balances.columns
    marked = balances.withColumn("_ck", tcust()).join(bounded_broadcast(cleared), "_ck", "left")
    hit = F.coalesce(F.col("_clear"), F.lit(False))
    new = marked.withColumn("points_val", F.when(hit, F.lit(0).cast("bigint")).otherwise(F.col("points_val"))) \
        .select(*cols)
    entries = (marked.where(hit & (F.col("points_val") != 0))
               .select(F.col("_ck").alias("cust_no"), "validity", (-F.col("points_val")).alias("points_val"),
                       F.lit(DEDUCTION).alias("points_type"),
                       entry_id(F.lit("clearing"), F.lit(tag), F.col("_ck"), F.col("validity")).alias("sys_serial_no")))
    return new, entries


def balance_reconciliation(balances: DataFrame, ledger: DataFrame, job_log: DataFrame) -> DataFrame:
    """Each bucket's balance next to the sum of its successful ledger entries."""
    ok = ledger.join(bounded_broadcast(counted_jobs(job_log).withColumnRenamed("job_id", "bak2")), "bak2",
                     "left_semi")
    led = ok.groupBy(tcust().alias("cust_no"), "validity").agg(F.sum("points_val").alias("ledger_points"))
    bal = balances.groupBy(tcust().alias("cust_no"), "validity").agg(F.sum("points_val").alias("balance"))
    j = bal.join(led, ["cust_no", "validity"], "full")
    return j.select("cust_no", "validity", "balance", "ledger_points",
                    (F.coalesce(F.col("balance"), F.lit(0)) == F.coalesce(F.col("ledger_points"), F.lit(0)))
                    .alias("agrees"))


# --------------------------------------------------------------------------- posting

@dataclass
class Posting:
    balances: DataFrame        # full new balance table
    ledger_entries: DataFrame  # staged entries not yet in the ledger, with their bucket
    clearing_entries: DataFrame
    jobs: DataFrame | None = None  # ids of all jobs whose points the balances hold


def post_awards(staged: DataFrame, balances: DataFrame, cust_info: DataFrame, black_list: DataFrame,
                as_of, years: int, tag: str, ledger: DataFrame | None = None,
                normalised: bool = False, applied: DataFrame | None = None) -> Posting:
    """Post one run's staged entries: total per customer, name and bucket them,
    merge into the balances, then zero every bucket of customers to clear.
    ``normalised`` balances (a snapshot written here) take the map-only merge.

    ``applied`` holds the ids of the jobs that the balances contain already
    (:func:`applied_jobs`): their points are not added again. ``tag`` is the job that the
    clearing entries belong to, one of its own for each run; they reconcile once the job log
    holds it as a success."""
    bucket = expiry_bucket(as_of, years)
    staged_b = staged.withColumn("validity", bucket)
    jobs = staged.select(F.col("bak2").alias("job_id")).distinct() if "bak2" in staged.columns else None
    due = staged_b
    if applied is not None:
        due = staged_b.join(bounded_broadcast(applied.select(F.col("job_id").alias("bak2"))), "bak2", "left_anti")
        jobs = applied.select("job_id").union(jobs).distinct()
    totals = due.groupBy(tcust().alias("cust_no"), "validity").agg(F.sum("points_val").alias("points_val"))
    names = latest_cust_info(cust_info).select("cust_no", "cust_name")
    deltas = totals.join(names, "cust_no", "left")
    merged = merge_small_deltas(balances, deltas) if normalised else merge_balances(balances, deltas)
    cleared, clearing = clear_blacklisted(merged, black_list, tag)
    appended = staged_b if ledger is None else new_entries(ledger, staged_b)
    return Posting(cleared.select(*BALANCE_COLUMNS), appended, complete_entries(clearing, as_of, tag, "cleared"), jobs)


def applied_jobs(spark: SparkSession, balances_path: str) -> DataFrame | None:
    """Ids of the jobs whose points a written balance snapshot holds; None if it has no such record."""
    return read_snapshot(spark, f"{balances_path}-jobs")


def commit_posting(posting: Posting, ledger_path: str, balances_path: str, buckets: int | None = None) -> None:
    """Write a posting: ledger entries and clearing entries first (append), then
    the record of the jobs in the new balances, then the balance snapshot to
    ``balances_path``, which must be a new location. With ``buckets`` the snapshot is
    stored in so many buckets, and :func:`read_balances` gives balances that the
    next posting merges in place.

    Entries that an earlier, stopped commit has written are not written again. A batch
    posted once more onto its own balances, with their :func:`applied_jobs`, changes nothing."""
    append_once(posting.ledger_entries, ledger_path)
    append_once(posting.clearing_entries, ledger_path)
    if posting.jobs is not None:
        posting.jobs.write.mode("overwrite").parquet(f"{balances_path}-jobs")
    if buckets:
        write_buckets(posting.balances, balances_path, BALANCE_KEY, buckets)
    else:
        posting.balances.write.mode("errorifexists").parquet(balances_path)


# --------------------------------------------------------------------------- reversal

@dataclass
class Reversal:
    entries: DataFrame   # reversal and adjustment entries
    balances: DataFrame  # full new balance table
    jobs: DataFrame      # ids of the jobs to mark reversed
    tag: str             # id of the job that the entries belong to


def reverse_entries(selected: DataFrame, ledger: DataFrame, balances: DataFrame, black_list: DataFrame,
                    tag: str, validity: str | None = None,
                    cust_info: DataFrame | None = None, normalised: bool = False,
                    jobs: DataFrame | None = None, counts: Observation | None = None) -> Reversal:
    """Reverse the selected ledger entries once each, except for blacklisted
    customers, post the reversals, and clamp every negative balance to zero with
    an adjustment entry. ``tag`` is the id of the reversal's own job, a new one for
    each run. ``jobs`` (``job_id``) are the jobs to mark reversed, such as
    :func:`jobs_of_date` finds; by default those with selected entries, which leaves
    out jobs that posted nothing. ``counts`` receives the number of selected entries
    before and after the exclusion, see :func:`without_blacklisted`."""
    sel = without_blacklisted(selected, black_list, counts)
    # A reversal's id follows from its entry's, so the ledger tells which entries are reversed already.
    sel = sel.withColumn("_reversal", entry_id(F.lit("reversal"), F.col("sys_serial_no")))
    sel = sel.join(ledger.select(F.col("sys_serial_no").alias("_reversal")), "_reversal", "left_anti")
    neg = -F.col("points_val")
    rev = sel.select(
        entry_id(F.lit("reversal"), F.col("sys_serial_no")).alias("sys_serial_no"),
        F.col("sys_serial_no").alias("reverses_id"), tcust().alias("cust_no"),
        (F.lit(validity) if validity else F.col("validity")).alias("validity"),
        neg.alias("points_val"), entry_type(neg).alias("points_type"), F.lit("reversal").alias("kind"))
    deltas = rev.groupBy("cust_no", "validity").agg(F.sum("points_val").alias("points_val"))
    merge = merge_small_deltas if normalised else merge_balances
    if cust_info is not None:
        deltas = deltas.join(latest_cust_info(cust_info).select("cust_no", "cust_name"), "cust_no", "left")
        merged = merge(balances, deltas)
    else:
        merged = merge(balances, deltas.withColumn("cust_name", F.lit(None).cast("string")),
                       names_from_deltas=False)
    clamped, adj = clamp_balances(merged, tag)
    if jobs is None:
        jobs = selected.select(F.col("bak2").alias("job_id")).distinct()
    return Reversal(rev.unionByName(adj).select(*ENTRY_COLUMNS), clamped.select(*BALANCE_COLUMNS), jobs, tag)


def select_job(ledger: DataFrame, job_id: str) -> DataFrame:
    """Entries of one job; the id compares as a string."""
    return ledger.where(F.col("bak2") == F.lit(str(job_id)))


def jobs_of_date(job_log: DataFrame, data_date: str) -> DataFrame:
    """Ids of a run date's successful jobs, also of those that posted nothing."""
    return job_log.where((F.col("data_date") == data_date) & (F.col("result") == SUCCESS)).select("job_id").distinct()


def jobs_of_rule(job_log: DataFrame, rule_id: str, start: str, end: str) -> DataFrame:
    """Ids of a rule's successful jobs with run dates from ``start`` to ``end``."""
    return job_log.where((F.col("rule_id") == rule_id) & F.col("data_date").between(start, end)
                         & (F.col("result") == SUCCESS)).select("job_id").distinct()


def select_date(ledger: DataFrame, job_log: DataFrame, data_date: str) -> DataFrame:
    jobs = jobs_of_date(job_log, data_date).select(F.col("job_id").alias("bak2"))
    return ledger.join(bounded_broadcast(jobs), "bak2", "left_semi")


def select_rule(ledger: DataFrame, job_log: DataFrame, rule_id: str, start: str, end: str) -> DataFrame:
    jobs = jobs_of_rule(job_log, rule_id, start, end).select(F.col("job_id").alias("bak2"))
    return ledger.join(bounded_broadcast(jobs), "bak2", "left_semi")


def mark_reversed(job_log: DataFrame, jobs: DataFrame) -> DataFrame:
    """The job log with the given jobs' result set to reversed, so they may run again."""
    hit = jobs.select("job_id", F.lit(True).alias("_rev"))
    cols = job_log.columns
    return (job_log.join(bounded_broadcast(hit), "job_id", "left")
            .withColumn("result", F.when(F.col("_rev"), F.lit(REVERSED)).otherwise(F.col("result")))
            .select(*cols))


def commit_reversal(rev: Reversal, ledger_path: str, balances_path: str, job_log: DataFrame | None = None,
                    job_log_path: str | None = None, as_of=None) -> None:
    """Append the entries, then write the new balances (a new location), then
    the job log with the jobs marked reversed (also a new location).

    The awards of a reversed job go on counting, and so do the entries: they belong to
    a successful job of their own, named by the tag. So awards that were not taken
    back, those of blacklisted customers, stay in ledger and balances alike."""
    day = as_of if as_of is not None else dt.date.today()
    append_once(complete_entries(rev.entries, day, rev.tag, "reversed"), ledger_path)
    rev.balances.write.mode("errorifexists").parquet(balances_path)
    if job_log is not None and job_log_path is not None:
        log = mark_reversed(job_log, rev.jobs)
        own = finished_job(log.sparkSession, rev.tag, "reversal", day)
        log.unionByName(new_entries(log, own, "job_id"), allowMissingColumns=True) \
            .write.mode("errorifexists").parquet(job_log_path)


# --------------------------------------------------------------------------- table-level jobs

def _first_job(spark: SparkSession, tables_dir: str):
    """The job of the ledger's first entry (smallest id): the example parameter
    of the reversal jobs."""
    first = read_table(spark, tables_dir, "point_detail", ["sys_serial_no", "bak2"]).orderBy("sys_serial_no").first()
    if first is None:
        return {"job_id": "", "data_date": "", "rule_id": ""}
    job = read_table(spark, tables_dir, "job_log").where(F.col("job_id") == first["bak2"]).first()
    return job or {"job_id": first["bak2"], "data_date": "", "rule_id": ""}


def latest_cust_info_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_cust_info(read_table(spark, tables_dir, "cust_info"))


def blacklist_action_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blacklist_action(read_table(spark, tables_dir, "black_list"))


def ledger_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_totals(read_table(spark, tables_dir, "point_detail", ["cust_no", "points_val"]))


def exclusion_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exclusion_counts(read_table(spark, tables_dir, "deposit_flow", ["cust_no"]),
                            read_table(spark, tables_dir, "black_list"))


def discard_failed_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = read_table(spark, tables_dir, "point_detail",
                        ["sys_serial_no", "cust_no", "points_val", "bak2", "validity"])
    return discard_failed_entries(ledger, read_table(spark, tables_dir, "job_log"))


def merge_balances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    deltas = ledger_deltas(read_table(spark, tables_dir, "point_detail"), read_table(spark, tables_dir, "cust_info"))
    return merge_balances(read_table(spark, tables_dir, "point_account"), deltas).select(*BALANCE_COLUMNS)


def merge_stored_balances_job(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """The merge of :func:`merge_balances_job`, onto balances that are stored in buckets first."""
    stored = write_buckets(normalise_balances(read_table(spark, tables_dir, "point_account")),
                           f"{ensure_checkpoint_dir(spark).rstrip('/')}/balances-{uuid.uuid4().hex}", BALANCE_KEY, buckets)
    return merge_by_key(stored, ledger_deltas(read_table(spark, tables_dir, "point_detail"), read_table(spark, tables_dir, "cust_info")))


def clamp_balances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bal = read_table(spark, tables_dir, "point_account").select(*BALANCE_COLUMNS)
    return clamp_balances(bal, "clamp")[0]


def clear_blacklisted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bal = read_table(spark, tables_dir, "point_account").select(*BALANCE_COLUMNS)
    entries = clear_blacklisted(bal, read_table(spark, tables_dir, "black_list"), "clear")[1]
    return entries.select("cust_no", "validity", "points_val", "points_type")


def balance_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance_reconciliation(read_table(spark, tables_dir, "point_account"),
                                  read_table(spark, tables_dir, "point_detail"),
                                  read_table(spark, tables_dir, "job_log"))


def split_name_scripts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_name_scripts(read_table(spark, tables_dir, "cust_info"))


def _reverse(spark: SparkSession, tables_dir: str, selected_fn, validity: str | None, tag: str) -> DataFrame:
    ledger = read_table(spark, tables_dir, "point_detail")
    job_log = read_table(spark, tables_dir, "job_log")
    rev = reverse_entries(selected_fn(ledger, job_log), ledger, read_table(spark, tables_dir, "point_account"),
                          read_table(spark, tables_dir, "black_list"), tag, validity)
    return rev.entries


def reverse_job_job(spark: SparkSession, tables_dir: str, job_id: str | None = None,
                    validity: str | None = None) -> DataFrame:
    """Reverse one job (by default the job of the ledger's first entry)."""
    job_id = job_id or _first_job(spark, tables_dir)["job_id"]
    return _reverse(spark, tables_dir, lambda led, jl: select_job(led, job_id), validity, f"job:{job_id}")


def reverse_date_job(spark: SparkSession, tables_dir: str, data_date: str | None = None,
                     validity: str | None = None) -> DataFrame:
    """Reverse all successful jobs of a run date (by default that of the ledger's first entry)."""
    data_date = data_date or _first_job(spark, tables_dir)["data_date"]
    return _reverse(spark, tables_dir, lambda led, jl: select_date(led, jl, data_date), validity,
                    f"date:{data_date}")


def reverse_rule_job(spark: SparkSession, tables_dir: str, rule_id: str | None = None, start: str | None = None,
                     end: str | None = None, validity: str | None = None) -> DataFrame:
    """Reverse one rule over a range of run dates (by default the rule of the
    ledger's first entry over that entry's month)."""
    if rule_id is None:
        job = _first_job(spark, tables_dir)
        rule_id = job["rule_id"]
        start = start or job["data_date"][:6] + "01"
        end = end or job["data_date"][:6] + "31"
    return _reverse(spark, tables_dir, lambda led, jl: select_rule(led, jl, rule_id, start, end), validity,
                    f"rule:{rule_id}:{start}:{end}")


def bound_query_scan(ledger: DataFrame, job_id: str, from_date: str) -> DataFrame:
    """Ledger rows of one job from a date on, with the bound values as plain
    column predicates so Parquet (or JDBC) evaluates them at the source."""
    return ledger.where((F.col("bak2") == F.lit(job_id)) & (F.col("occur_date") >= F.lit(from_date))) \
        .select("sys_serial_no", "cust_no", "points_val")


def bound_query_scan_job(spark: SparkSession, tables_dir: str, job_id: str | None = None,
                         from_date: str | None = None) -> DataFrame:
    """By default the job and the date of the ledger's first entry (smallest id)."""
    if job_id is None:
        first = read_table(spark, tables_dir, "point_detail", ["sys_serial_no", "bak2", "occur_date"]) \
            .orderBy("sys_serial_no").first()
        job_id, from_date = (first["bak2"], from_date or first["occur_date"]) if first else ("", "")
    return bound_query_scan(read_table(spark, tables_dir, "point_detail"), job_id, from_date)


def limit_rows(ledger: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` entries with the smallest ids (a top-k, not a full sort)."""
    return ledger.orderBy("sys_serial_no").limit(n).select("sys_serial_no", "cust_no", "points_val")


def limit_rows_job(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return limit_rows(read_table(spark, tables_dir, "point_detail", ["sys_serial_no", "cust_no", "points_val"]), n)


# --------------------------------------------------------------------------- SQL statements the tests compare with

LATEST_CUST_INFO_SQL = """
SELECT cust_no, cust_name, cre_dt FROM (
  SELECT trim(cust_no) AS cust_no, cust_name, cre_dt,
         row_number() OVER (PARTITION BY trim(cust_no)
                            ORDER BY cre_dt DESC NULLS LAST, cust_name ASC NULLS LAST) AS rn
  FROM cust_info) WHERE rn = 1
"""

BLACKLIST_ACTION_SQL = """
SELECT trim(cust_no) AS cust_no,
       CASE WHEN bool_or(coalesce(trim(black_type) IN ('1', '2'), false)) THEN 'clear' ELSE 'noincrease' END AS action
FROM black_list GROUP BY 1
"""

LEDGER_TOTALS_SQL = "SELECT trim(cust_no) AS cust_no, CAST(sum(points_val) AS BIGINT) AS points_val FROM point_detail GROUP BY 1"

EXCLUSION_COUNTS_SQL = """
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE trim(cust_no) NOT IN (SELECT trim(cust_no) FROM black_list WHERE cust_no IS NOT NULL))
         AS rows_after
FROM deposit_flow
"""

DISCARD_FAILED_ENTRIES_SQL = """
SELECT sys_serial_no, cust_no, points_val, bak2, validity FROM point_detail
WHERE bak2 NOT IN (SELECT job_id FROM job_log WHERE result <> '0')
"""

MERGE_BALANCES_SQL = """
WITH names AS (
  SELECT cust_no, cust_name FROM (
    SELECT trim(cust_no) AS cust_no, cust_name,
           row_number() OVER (PARTITION BY trim(cust_no) ORDER BY cre_dt DESC NULLS LAST, cust_name NULLS LAST) rn
    FROM cust_info) WHERE rn = 1),
d AS (
  SELECT s.cust_no, s.validity, n.cust_name, s.points_val FROM (
    SELECT trim(cust_no) AS cust_no, validity, sum(points_val) AS points_val FROM point_detail GROUP BY 1, 2) s
  LEFT JOIN names n USING (cust_no)),
t AS (SELECT trim(cust_no) AS cust_no, validity, min(cust_name) AS cust_name, sum(points_val) AS points_val
      FROM point_account GROUP BY 1, 2)
SELECT coalesce(t.cust_no, d.cust_no) AS cust_no, coalesce(t.validity, d.validity) AS validity,
       CASE WHEN d.cust_no IS NOT NULL THEN d.cust_name ELSE t.cust_name END AS cust_name,
       CAST(coalesce(t.points_val, 0) + coalesce(d.points_val, 0) AS BIGINT) AS points_val
FROM t FULL JOIN d ON t.cust_no = d.cust_no AND t.validity = d.validity
"""

CLAMP_BALANCES_SQL = """
SELECT cust_no, validity, cust_name, CASE WHEN points_val < 0 THEN 0 ELSE points_val END AS points_val
FROM point_account
"""

CLEAR_BLACKLISTED_SQL = """
SELECT trim(a.cust_no) AS cust_no, a.validity, -a.points_val AS points_val, '1005' AS points_type
FROM point_account a
WHERE a.points_val <> 0 AND trim(a.cust_no) IN (
  SELECT trim(cust_no) FROM black_list WHERE trim(black_type) IN ('1', '2'))
"""

BALANCE_RECONCILIATION_SQL = """
WITH l AS (SELECT trim(cust_no) AS cust_no, validity, sum(points_val) AS ledger_points FROM point_detail
           WHERE bak2 IN (SELECT job_id FROM job_log WHERE result = '0') GROUP BY 1, 2),
b AS (SELECT trim(cust_no) AS cust_no, validity, sum(points_val) AS balance FROM point_account GROUP BY 1, 2)
SELECT coalesce(b.cust_no, l.cust_no) AS cust_no, coalesce(b.validity, l.validity) AS validity,
       CAST(b.balance AS BIGINT) AS balance, CAST(l.ledger_points AS BIGINT) AS ledger_points,
       coalesce(b.balance, 0) = coalesce(l.ledger_points, 0) AS agrees
FROM b FULL JOIN l ON b.cust_no = l.cust_no AND b.validity = l.validity
"""

SPLIT_NAME_SCRIPTS_SQL = """
SELECT cust_no, cust_name,
       regexp_replace(cust_name, '[^一-龥]|牌', '', 'g') AS han,
       regexp_replace(cust_name, '[一-龥()]', '', 'g') AS other
FROM cust_info
"""

LIMIT_ROWS_SQL = "SELECT sys_serial_no, cust_no, points_val FROM point_detail ORDER BY sys_serial_no NULLS FIRST LIMIT 100"

BOUND_QUERY_SCAN_SQL = """
WITH j AS (SELECT bak2, occur_date FROM point_detail ORDER BY sys_serial_no LIMIT 1)
SELECT p.sys_serial_no, p.cust_no, p.points_val FROM point_detail p, j
WHERE p.bak2 = j.bak2 AND p.occur_date >= j.occur_date
"""


# --------------------------------------------------------------------------- identity map

def identity_map(account_links: DataFrame, customer_links: DataFrame) -> DataFrame:
    """Link accounts and cards to customer ids, keeping orphans of both sides.

    ``account_links``: acct_no, card_no, acct_cust_no, cust_id;
    ``customer_links``: cust_no, cust_id. A full outer join on cust_id: one row
    per matching pair, each unmatched row once with NULLs for the other side.
    """
    a = account_links.select("acct_no", "card_no", "acct_cust_no", F.col("cust_id").alias("_a_id"))
    c = customer_links.select("cust_no", F.col("cust_id").alias("_c_id"))
    j = a.join(c, F.col("_a_id") == F.col("_c_id"), "full")
    return j.select("acct_no", "card_no", "acct_cust_no", F.coalesce("_a_id", "_c_id").alias("cust_id"), "cust_no")


def identity_map_snapshot(spark: SparkSession, path: str, account_links: DataFrame,
                          customer_links: DataFrame, rebuild: bool = True) -> DataFrame:
    """Keep the identity map as a snapshot: replace it (``rebuild``), or read it
    back and build it only when it does not exist."""
    if rebuild:
        write_snapshot(identity_map(account_links, customer_links), path)
    return read_or_build(spark, path, lambda: identity_map(account_links, customer_links))


# --------------------------------------------------------------------------- database round trip

EMBEDDED_URL = "jdbc:derby:memory:ledgerflow;create=true"
EMBEDDED_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def ledger_db_roundtrip(spark: SparkSession, ledger_rows: DataFrame, url: str = EMBEDDED_URL,
                        table: str = "POINT_DETAIL", mode: str = "overwrite",
                        driver: str | None = EMBEDDED_DRIVER) -> DataFrame:
    """Write the ledger to a database table in batches of 1,000 rows (string
    columns declared as VARCHAR) and read the table back."""
    from ledgerflow.sources.jdbc import jdbc_scan, jdbc_write
    props = {"driver": driver} if driver else {}
    jdbc_write(ledger_rows, url, table, mode=mode, batch_size=1000, properties=props)
    return jdbc_scan(spark, url, table, props).select(*ledger_rows.columns)


def ledger_db_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of the whole ledger through an embedded, in-process database."""
    return ledger_db_roundtrip(spark, read_table(spark, tables_dir, "point_detail"))


LEDGER_DB_WRITE_SQL = "SELECT * FROM point_detail"


def _reverse_sql(selection: str, tag: str) -> str:
    """SQL statement for a reversal (used by the tests): ``selection`` picks ledger rows (alias
    p), ``tag`` is the SQL text of the run tag used in adjustment ids."""
    return f"""
WITH sel AS (SELECT p.* FROM point_detail p WHERE {selection}
             AND trim(p.cust_no) NOT IN (SELECT trim(cust_no) FROM black_list WHERE cust_no IS NOT NULL)),
rev AS (SELECT sha256('reversal|' || sys_serial_no) AS sys_serial_no, sys_serial_no AS reverses_id,
               trim(cust_no) AS cust_no, validity, -points_val AS points_val,
               CASE WHEN -points_val >= 0 THEN '0004' ELSE '1005' END AS points_type, 'reversal' AS kind FROM sel),
d AS (SELECT cust_no, validity, sum(points_val) AS points_val FROM rev GROUP BY 1, 2),
t AS (SELECT trim(cust_no) AS cust_no, validity, sum(points_val) AS points_val FROM point_account GROUP BY 1, 2),
m AS (SELECT coalesce(t.cust_no, d.cust_no) AS cust_no, coalesce(t.validity, d.validity) AS validity,
             coalesce(t.points_val, 0) + coalesce(d.points_val, 0) AS points_val
      FROM t FULL JOIN d ON t.cust_no = d.cust_no AND t.validity = d.validity)
SELECT * FROM rev
UNION ALL
SELECT sha256('adjustment|' || ({tag}) || '|' || cust_no || '|' || validity), NULL, cust_no, validity,
       CAST(-points_val AS BIGINT), '0004', 'adjustment'
FROM m WHERE points_val < 0
"""


_FIRST_JOB = "(SELECT bak2 FROM point_detail ORDER BY sys_serial_no NULLS FIRST LIMIT 1)"
_FIRST_DATE = f"(SELECT data_date FROM job_log WHERE job_id = {_FIRST_JOB})"
_FIRST_RULE = f"(SELECT rule_id FROM job_log WHERE job_id = {_FIRST_JOB})"

REVERSE_JOB_SQL = _reverse_sql(f"p.bak2 = {_FIRST_JOB}", f"'job:' || {_FIRST_JOB}")
REVERSE_DATE_SQL = _reverse_sql(
    f"p.bak2 IN (SELECT job_id FROM job_log WHERE data_date = {_FIRST_DATE} AND result = '0')",
    f"'date:' || {_FIRST_DATE}")
REVERSE_RULE_SQL = _reverse_sql(
    f"p.bak2 IN (SELECT job_id FROM job_log WHERE rule_id = {_FIRST_RULE} AND result = '0' "
    f"AND data_date BETWEEN substr({_FIRST_DATE}, 1, 6) || '01' AND substr({_FIRST_DATE}, 1, 6) || '31')",
    f"'rule:' || {_FIRST_RULE} || ':' || substr({_FIRST_DATE}, 1, 6) || '01:' || substr({_FIRST_DATE}, 1, 6) || '31'")
