"""Conformance of a table to a column spec.

A spec gives, per column, a name, type, maximum length, not-null flag, key
flag, default and comment (a spreadsheet of column specs, as data teams keep
them). Instead of generating DDL, the spec is enforced on the data: defaults
fill NULLs, and every breach becomes a violation row. Key uniqueness is one
grouped count over the key (partially aggregated), joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import bounded_broadcast
from ledgerflow.session import checkpointed
from ledgerflow.sources.tables import read_table

STRING_TYPES = ("varchar", "char", "string", "text", "nvarchar")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: str
    length: int | None = None
    nn: bool = False
    pk: bool = False
    default: str | None = None
    comment: str | None = None
    ai: bool = False

    @property
    def is_string(self) -> bool:
        return self.data_type.strip().lower().split("(")[0] in STRING_TYPES

    @property
    def spark_type(self) -> str:
        return "string" if self.is_string else self.data_type.strip().lower()


@dataclass
class Conformance:
    rows: DataFrame        # conforming rows, defaults applied, comments as column metadata
    violations: DataFrame  # key, column_name, reason


def _valued(spec: ColumnSpec) -> Column:
    c = F.col(spec.name)
    if spec.default is not None:
        c = F.coalesce(c, F.lit(spec.default).cast(spec.spark_type))
    return c


def conform(df: DataFrame, spec: list[ColumnSpec], key: str) -> Conformance:
    """Apply defaults, then report 'null' (NULL in a not-null column), 'too_long'
    (more characters than the length, trailing blanks counted), 'bad_type'
    (a value that does not read as the column's type) and 'duplicate_key'
    (every row whose key value occurs more than once). A row with several
    breaches gets several violation rows; repeated rows repeat."""
    filled = df.select(*[_valued(s).alias(s.name) for s in spec],
                       *[c for c in df.columns if c not in {s.name for s in spec}])
    checks = []
    for s in spec:
        c = F.col(s.name)
        if s.nn:
            checks.append(F.when(c.isNull(), F.struct(F.lit(s.name).alias("column_name"), F.lit("null").alias("reason"))))
        if s.is_string and s.length:
            checks.append(F.when(F.length(c) > s.length,
                                 F.struct(F.lit(s.name).alias("column_name"), F.lit("too_long").alias("reason"))))
        if not s.is_string:
            typed = F.expr(f"try_cast(`{s.name}` as {s.spark_type})")
            checks.append(F.when(c.isNotNull() & typed.isNull(),
                                 F.struct(F.lit(s.name).alias("column_name"), F.lit("bad_type").alias("reason"))))
    pk = [s.name for s in spec if s.pk]
    if pk:
        dups = filled.groupBy(*pk).count().where(F.col("count") > 1).select(*pk, F.lit(True).alias("_dup"))
        filled = filled.join(bounded_broadcast(dups), pk, "left")
        checks.append(F.when(F.col("_dup"), F.struct(F.lit(",".join(pk)).alias("column_name"),
                                                    F.lit("duplicate_key").alias("reason"))))
    else:
        filled = filled.withColumn("_dup", F.lit(None).cast("boolean"))
    flagged = filled.withColumn("_v", F.filter(F.array(*checks), lambda x: x.isNotNull()))
    violations = flagged.select(F.col(key), F.inline("_v"))
    meta = {s.name: s for s in spec}
    ok = flagged.where(F.size("_v") == 0).select(
        *[(F.col(s.name).cast(s.spark_type).alias(s.name, metadata={"comment": s.comment or ""})
           if s.name in meta else F.col(s.name)) for s in spec])
    return Conformance(ok, violations)


# --------------------------------------------------------------------------- loading raw text

INTEGERS = {"int": "int", "integer": "int", "bigint": "bigint"}


@dataclass
class Load:
    rows: DataFrame      # accepted rows, typed, with their ids
    rejected: DataFrame  # the raw rows that break the spec, with ``breaches`` (column_name, reason)


def load_by_spec(raw: DataFrame, spec: list[ColumnSpec], table: DataFrame | None = None) -> Load:
    """Type raw text by a column spec: NULLs take their default, auto-increment columns get
    ids above the largest one in ``table``, and rows that break the spec are set aside.

    A breach is 'null' (in a not-null column), 'too_long' (trailing blanks count) or 'bad_type'
    (no whole number in range; blanks around it are allowed). The rows are checkpointed, so
    that their places, and with them the ids, stay put; ids run on without gaps and no step
    sorts or holds all rows in one task."""
    given = [s for s in spec if not s.ai]
    breaches, values = [], []
    for s in given:
        text = F.coalesce(F.col(s.name), F.lit(s.default)) if s.default is not None else F.col(s.name)
        value, wrong = text, F.lit(False)
        if not s.is_string:
            kind = INTEGERS[s.spark_type]
            digits = F.regexp_extract(text, r"^\s*([0-9]+)\s*$", 1)
            value = F.when(digits != "", digits.try_cast(kind))
            wrong = text.isNotNull() & value.isNull()
        reason = F.when(text.isNull() & F.lit(s.nn), "null").when(wrong, "bad_type")
        if s.is_string and s.length is not None:
            reason = reason.when(F.length(text) > s.length, "too_long")
        breaches.append(F.struct(F.lit(s.name).alias("column_name"), reason.alias("reason")))
        values.append(value.alias(s.name))
    judged = raw.withColumn("breaches", F.filter(F.array(*breaches), lambda b: b["reason"].isNotNull()))
    accepted = judged.where(F.size("breaches") == 0).select(*values)
    counters = [s.name for s in spec if s.ai]
    if counters:
        accepted = with_ids(accepted, counters, table)
    return Load(accepted.select(*[s.name for s in spec]), judged.where(F.size("breaches") > 0))


def with_ids(rows: DataFrame, names: list[str], table: DataFrame | None = None) -> DataFrame:
    """Number rows from 1, or from above the largest id in ``table``, without gaps."""
    in_part = (1 << 33) - 1  # a monotonic id holds the partition above these bits, the row's place in it below
    placed = checkpointed(rows.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition, so one task orders them.
    offsets = sizes.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"))
    out = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    for name in names:
        top = 0 if table is None else table.agg(F.max(name)).first()[0] or 0
        out = out.withColumn(name, F.col("_offset") + F.col("_place").bitwiseAND(in_part) + F.lit(top + 1).cast("bigint"))
    return out.drop("_part", "_place", "_offset")


PAPERS_SPEC = [
    ColumnSpec("id", "bigint", pk=True, ai=True), ColumnSpec("ut", "varchar", 19, nn=True), ColumnSpec("ti", "varchar", 200),
    ColumnSpec("so", "varchar", 60, nn=True), ColumnSpec("tc", "int", default="0"), ColumnSpec("py", "int", nn=True)]


def spec_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publication records as a typed table with ids."""
    return load_by_spec(read_table(spark, tables_dir, "papers", ["ut", "ti", "so", "tc", "py"]), PAPERS_SPEC).rows
