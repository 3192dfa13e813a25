"""Points formulas and ledger-entry columns.

A rule's formula is ``per,points,cap``: ``points`` points per ``per`` of the
measure, at most ``cap`` (0 means no cap), truncated toward zero. Scoring is
done in decimals with SQL's integral division ``div``, so 29/100*100 gives 29,
not the 28 that doubles give.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F

AWARD, DEDUCTION = "0004", "1005"


@dataclass(frozen=True)
class Formula:
    per: Decimal
    points: Decimal
    cap: Decimal

    @classmethod
    def parse(cls, text: str) -> "Formula":
        """Parse ``per,points,cap``; blanks around the parts are ignored."""
        parts = [p.strip() for p in (text or "").split(",")]
        if len(parts) != 3:
            raise ValueError(f"formula {text!r} is not 'per,points,cap'")
        try:
            per, points, cap = (Decimal(p) for p in parts)
        except InvalidOperation as exc:
            raise ValueError(f"formula {text!r} has a non-numeric part") from exc
        if per == 0:
            raise ValueError(f"formula {text!r} divides by zero (per = 0)")
        return cls(per, points, cap)


def idiv(a: Column, b: Column) -> Column:
    """Exact integral division, truncating toward zero (SQL ``a div b``)."""
    return F.call_function("div", a, b)


def score_points(measure: Column, formula: Formula, mode: str = "float", n: Column | None = None) -> Column:
    """Points for a decimal or integral measure, or for the mean ``measure / n``; NULL measures give NULL.

    ``float`` mode: ``measure / per * points``; ``int`` mode:
    ``trunc(trunc(measure) / per) * points``. The result is lowered to the cap
    when the cap is positive and exceeded, then truncated toward zero.
    """
    per = F.lit(formula.per)
    pts = F.lit(formula.points)
    n = F.lit(1) if n is None else F.nullif(n, F.lit(0))
    if mode == "float":
        points = idiv(measure * pts, per * n)
    elif mode == "int":
        points = idiv(idiv(idiv(measure, n), per) * pts, F.lit(Decimal(1)))
    else:
        raise ValueError(f"unknown scoring mode {mode!r}")
    if formula.cap > 0:
        cap = F.lit(int(formula.cap)).cast("bigint")
        points = F.when(points > cap, cap).otherwise(points)
    return points.cast("bigint")


def entry_type(points: Column) -> Column:
    """Ledger entry type: award for zero or more points, deduction below zero."""
    return F.when(points >= 0, F.lit(AWARD)).otherwise(F.lit(DEDUCTION))


def entry_id(*parts: Column) -> Column:
    """Deterministic entry id from an entry's business key, so a rerun yields
    the same ids and appends stay idempotent."""
    return F.sha2(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]), 256)
