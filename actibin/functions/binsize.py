"""Epoch widths ("bin sizes") as typed by users, e.g. ``3T``, ``30S``, ``1h30min``, ``W``, ``ME``.

A bin size is either a *fixed* width -- an optional positive count, decimals
allowed, followed by a unit, or a concatenation of such terms -- or a
*calendar* rule -- an optional positive integer count followed by a weekly,
monthly, quarterly, yearly or business-day anchor.

Fixed bins are counted from 00:00 of a recording's first day.  Calendar bins
follow the calendar; with a count above one they are anchored at the
recording's first period.  ``ME``, ``QE``, ``YE`` and ``W`` bins are labelled
by their last day and include that whole day; the others by their first day.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import types as T

from .timeparse import MICROS_PER_DAY

# Fixed-width units and their length in microseconds.
FIXED_UNITS_US = {
    "D": 86_400_000_000,
    "H": 3_600_000_000,
    "h": 3_600_000_000,
    "T": 60_000_000,
    "min": 60_000_000,
    "S": 1_000_000,
    "s": 1_000_000,
    "L": 1_000,
    "ms": 1_000,
    "U": 1,
    "us": 1,
}

# Day names for weekly rules, Monday first.
WEEKDAYS = ["MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"]

# Calendar anchors: months per period and whether the label is the period's last day.
MONTHLY_ANCHORS = {
    "MS": (1, False),
    "ME": (1, True),
    "M": (1, True),
    "QS": (3, False),
    "QE": (3, True),
    "Q": (3, True),
    "YS": (12, False),
    "YE": (12, True),
    "Y": (12, True),
}

_UNIT_ALT = "min|ms|us|D|H|h|T|S|s|L|U"
_FIXED_TERM = re.compile(rf"(\d+(?:\.\d+)?)?({_UNIT_ALT})")
_FIXED_FULL = re.compile(rf"(?:(?:\d+(?:\.\d+)?)?(?:{_UNIT_ALT}))+")
_CALENDAR_FULL = re.compile(
    r"(\d+)?(W(?:-(MON|TUE|WED|THU|FRI|SAT|SUN))?|MS|ME|M|QS|QE|Q|YS|YE|Y|B)"
)

KIND_FIXED = "fixed"
KIND_WEEK = "week"
KIND_MONTH = "month"
KIND_BDAY = "bday"


@dataclass(frozen=True)
class BinRule:
    """A parsed bin size.

    ``kind`` is one of fixed, week, month, bday.  For fixed rules ``width_us``
    is the width; for calendar rules ``n`` is the count of periods per bin,
    ``months`` the months per period (1, 3 or 12), ``week_end`` the weekday
    (Monday = 0) that ends a week, and ``label_end`` whether bins are
    labelled by their last day.
    """

    binsize: str
    kind: str
    width_us: int = 0
    n: int = 1
    months: int = 1
    week_end: int = 6
    label_end: bool = False

    @property
    def cell_us(self) -> int:
        """Pre-aggregation cell for fixed rules: gcd of the width and a day."""
        return math.gcd(self.width_us, MICROS_PER_DAY) if self.kind == KIND_FIXED else 0

    @property
    def needs_origin(self) -> bool:
        """Whether bins depend on the recording's first day or period."""
        if self.kind == KIND_FIXED:
            return MICROS_PER_DAY % self.width_us != 0
        return self.n > 1


def parse_binsize(binsize: str | None) -> BinRule:
    """Parse a bin size; raise ``ValueError`` with a reason when it is not valid."""
    binsize = binsize or ""
    m = _CALENDAR_FULL.fullmatch(binsize)
    if m:
        n = int(m.group(1)) if m.group(1) is not None else 1
        if n <= 0:
            raise ValueError(f"binsize {binsize!r} must have a positive count.")
        anchor = m.group(2)
        if anchor == "B":
            return BinRule(binsize, KIND_BDAY, n=n)
        if anchor.startswith("W"):
            day = m.group(3) or "SUN"
            return BinRule(binsize, KIND_WEEK, n=n, week_end=WEEKDAYS.index(day), label_end=True)
        months, label_end = MONTHLY_ANCHORS[anchor]
        return BinRule(binsize, KIND_MONTH, n=n, months=months, label_end=label_end)
    if _FIXED_FULL.fullmatch(binsize):
        terms = [(float(count or 1), unit) for count, unit in _FIXED_TERM.findall(binsize)]
        width_us = int(round(sum(count * FIXED_UNITS_US[unit] for count, unit in terms)))
        if width_us <= 0 or not all(count for count, _ in terms):
            raise ValueError(f"binsize {binsize!r} must have positive counts and a positive width.")
        return BinRule(binsize, KIND_FIXED, width_us=width_us)
    raise ValueError(f"binsize {binsize!r} is not a recognised width or calendar rule.")


def cell_width(binsizes: Iterable[str]) -> int:
    """The widest cell of time, in microseconds, that no bin of any of the sizes cuts."""
    return math.gcd(MICROS_PER_DAY, *[parse_binsize(b).width_us for b in binsizes])  # calendar rules have width 0


def binsize_problem(binsize: str | None) -> str | None:
    """``missing_binsize``, ``bad_binsize`` or None for a valid bin size."""
    if binsize is None or binsize == "":
        return "missing_binsize"
    try:
        parse_binsize(binsize)
    except ValueError:
        return "bad_binsize"
    return None


RULE_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("width_us", T.LongType()),
        T.StructField("cell_us", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("months", T.LongType()),
        T.StructField("week_end", T.LongType()),
        T.StructField("label_end", T.BooleanType()),
        T.StructField("needs_origin", T.BooleanType()),
    ]
)
