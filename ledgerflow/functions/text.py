"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The CJK Unified Ideographs block as the source systems test it (U+4E00..U+9FA5).
HAN_CLASS = "一-龥"
BRAND = "牌"  # "brand", dropped from the Han part of model names


def keep_han(col: Column) -> Column:
    """Only the Han characters U+4E00..U+9FA5, in order, except 牌."""
    return F.regexp_replace(col, f"[^{HAN_CLASS}]|{BRAND}", "")


def strip_han(col: Column) -> Column:
    """Remove the Han characters (牌 included) and ASCII parentheses; full-width
    brackets, blanks and Latin letters stay."""
    return F.regexp_replace(col, f"[{HAN_CLASS}()]", "")


def last_path_segment(url: Column) -> Column:
    """Text after the last '/', query and fragment included."""
    return F.substring_index(url, "/", -1)
