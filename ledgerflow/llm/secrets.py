"""Secrets in whole texts: known formats, and strings too random to be words.

Known formats are found by pattern. Further candidates are long strings of letters
and digits; a window slides over each, and its Shannon entropy is kept up to date
from two changed counts a step. What the entropy must reach depends on the
string's character class. Strings on the allow list are never reported.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans at one place are listed.
KINDS = ["assign", "access", "hex", "entropy"]

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW

#: Results that a scan gathers before it adds them to the others, and counts held in one long.
BLOCK, PACKED = 256, 12
#: Bits per character that a window must reach, by the string's characters.
LEAST_BITS = {"^[0-9a-fA-F]+$": 3.2, "^[A-Za-z0-9]+$": 3.7, ".*": 3.9}
#: Long strings that are no secrets: without a digit or without a letter, ids in groups, file and web paths.
ALLOWED = r"^[^0-9]*$|^[^A-Za-z]*$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^/?[a-z_-]+(/[a-z0-9_-]+)+/?$"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, wherever and however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _scan(items: Column, first: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step`` makes of each item, given what it carried on from the items before.

    ``kind`` is the type of the results. They are gathered in blocks, because each
    addition to an array copies it.
    """
    def add(acc: Column, item: Column) -> Column:
        carried, result = step(acc["at"], item)
        return F.struct(carried.alias("at"), F.concat(acc["out"], F.array(result)).alias("out"))

    def add_block(acc: Column, start: Column, items: Column) -> Column:
        new = F.aggregate(F.slice(items, start, BLOCK), F.struct(acc["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("out")), add)
        return _bound(new, lambda n: F.struct(n["at"].alias("at"), F.concat(acc["out"], F.array(n["out"])).alias("out")))

    state = F.struct(first.alias("at"), F.array().cast(f"array<array<{kind}>>").alias("out"))

    def gather(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
        return F.aggregate(starts, state, lambda acc, i: add_block(acc, i, items), lambda acc: F.flatten(acc["out"]))

    return _bound(items, gather)


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as ``match``, ``start`` and ``end`` in characters.

    The pieces between the matches give their places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    kind = "struct<match:string,start:int,end:int>"

    def place(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["between"])
        end = start + F.length(pair["match"])
        return end, F.struct(pair["match"].alias("match"), start.alias("start"), end.alias("end"))

    pairs = F.zip_with(between, found, lambda b, m: F.struct(b.alias("between"), m.alias("match")))
    placed = _scan(F.filter(pairs, lambda p: p["match"].isNotNull()), F.lit(0), kind, place)
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(f"array<{kind}>"))


def _rises() -> Column:
    """By how much the sum of n log2(n) over all counts rises when one grows from n, from 0 on."""
    bits = [n * math.log2(n) if n else 0.0 for n in range(WINDOW + 2)]
    return F.lit([after - before for before, after in zip(bits, bits[1:])])


def _most_entropy(text: Column) -> Column:
    """The largest entropy, in bits per character, of any window of the string.

    A step of the window takes one character's count down and one's up. The counts
    are five bits each, ``PACKED`` of them in a long.
    """
    def counter(char: Column) -> Column:
        code = F.greatest(F.ascii(char) - ord("+"), F.lit(0))
        return _bound(F.struct(F.floor(code / PACKED).cast("int").alias("part"), (code % PACKED * 5).alias("shift")), lambda c: F.struct(
            c["part"], c["shift"], F.call_function("shiftleft", F.lit(1).cast("long"), c["shift"]).alias("unit")))

    def count(counts: Column, of: Column) -> Column:
        return F.call_function("shiftright", F.element_at(counts, of["part"] + 1), of["shift"]).bitwiseAND(F.lit(31).cast("long")).cast("int")

    def slide(acc: Column, gone: Column, new: Column) -> Column:
        change = F.element_at(_rises(), count(acc["counts"], new) + 1) - F.element_at(_rises(), count(acc["counts"], gone))
        counts = F.transform(acc["counts"], lambda n, i: n + F.when(i == new["part"], new["unit"]).otherwise(0)
                             - F.when(i == gone["part"], gone["unit"]).otherwise(0))
        return F.struct(counts.alias("counts"), (acc["total"] + F.when(gone == new, 0.0).otherwise(change)).alias("total"),
                        F.least(acc["least"], acc["total"]).alias("least"))

    def search(chars: Column) -> Column:
        empty = F.struct(F.array_repeat(F.lit(0).cast("long"), -(-80 // PACKED)).alias("counts"), F.lit(0.0).alias("total"))
        head = F.aggregate(F.slice(chars, 1, WINDOW), empty, lambda acc, new: F.struct(
            F.transform(acc["counts"], lambda n, i: n + F.when(i == new["part"], new["unit"]).otherwise(0)).alias("counts"),
            (acc["total"] + F.element_at(_rises(), count(acc["counts"], new) + 1)).alias("total")))
        state = _bound(head, lambda h: F.struct(h["counts"], h["total"], h["total"].alias("least")))
        steps = F.when(F.size(chars) > WINDOW, F.sequence(F.lit(1), F.size(chars) - WINDOW)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(steps, state, lambda acc, i: slide(acc, F.element_at(chars, i), F.element_at(chars, i + WINDOW)),
                           lambda acc: F.least(acc["least"], acc["total"]))

    return F.log2(F.lit(float(WINDOW))) - _bound(F.transform(F.split(text, ""), counter), search) / WINDOW


def _random(candidate: Column) -> Column:
    """Whether a candidate string is random enough for its character class and not allowed."""
    least = F.coalesce(*[F.when(candidate.rlike(p), F.lit(bits)) for p, bits in LEAST_BITS.items()])
    return F.when(candidate.rlike(ALLOWED), F.lit(False)).otherwise(_most_entropy(candidate) >= least)


def _not_covered(matches: Column, spans: Column) -> Column:
    """The matches that sorted spans do not cover whole, even together."""
    def join(at: Column, s: Column) -> tuple[Column, Column]:
        new = F.struct(F.when(s["start"] <= at["end"], at["start"]).otherwise(s["start"]).alias("start"), F.greatest(at["end"], s["end"]).alias("end"))
        return new, new

    def reach(at: Column, item: Column) -> tuple[Column, Column]:
        known = item["match"].isNull()
        return F.when(known, F.greatest(at, item["end"])).otherwise(at), F.when(~known & (at < item["end"]), item)

    nowhere = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"))
    joined = F.transform(_scan(spans, nowhere, "struct<start:int,end:int>", join), lambda s: F.struct(
        s["start"], F.lit(None).cast("string").alias("match"), s["end"]))  # NULL sorts before a match at the same place
    found = F.transform(matches, lambda m: F.struct(m["start"], m["match"], m["end"]))
    return F.filter(_scan(F.array_sort(F.concat(joined, found)), F.lit(0), "struct<start:int,match:string,end:int>", reach), lambda m: m.isNotNull())


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: ``start``, ``kind`` (its place in ``KINDS``) and ``end`` of each span, in that order.

    Places count characters, ends are exclusive. A NULL or empty text has none.
    A string that known formats cover whole is not reported again as a random one;
    one that they cover in part is, beside them.
    A column of ``docs`` named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(_matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 1)) >= 8)
    found = [assigned, _matches(text, ACCESS), _matches(text, HEX)]

    def spans(matches: Column, kind: int) -> Column:
        return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    known = docs.withColumn("secrets", F.array_sort(F.concat(*[spans(m, i) for i, m in enumerate(found)])))
    more = F.filter(_not_covered(_matches(text, CANDIDATE), F.col("secrets")), lambda m: _random(m["match"]))
    return known.withColumn("secrets", F.array_sort(F.concat("secrets", spans(more, 3))))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other texts and all other columns stay as they are."""
    text = F.col("text")
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(acc: Column, s: Column) -> Column:
        kept = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        new = F.concat(acc["out"], F.when(s["start"] >= acc["at"], F.concat(kept, F.lit(mark))).otherwise(F.lit("")))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), new.alias("out"))

    clean = F.aggregate("secrets", state, cut, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text"))
    return found.select(F.col("row").withField("text", F.when(F.size("secrets") > 0, clean).otherwise(text)).alias("row")).select("row.*")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(count, range(3)), F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
