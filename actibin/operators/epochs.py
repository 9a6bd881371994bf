"""Epoch means: the mean of each value column per time bin of each recording.

Plan shape, chosen so that no recording, however long, lands in one task:

1. Each timed row gets a *cell*: for a fixed width W, the number of the
   ``gcd(W, 1 day)``-wide slot since 1970 (so a cell never straddles a bin,
   whatever midnight the recording starts on); for calendar rules, the
   number of its week, month, quarter, year or business day.
2. Partial aggregation by (recording, cell): sums and counts of the non-null,
   non-NaN values.  This is the only stage that sees every sample and it
   combines map-side before the shuffle.
3. Only when the bins depend on where a recording starts (a width that does
   not divide a day, or a calendar count above one) the recording's first
   cell is joined back to the (much smaller) cell aggregates, and cells are
   folded into bins.
4. Empty-bin fill: per recording, the range of bin numbers is generated in
   bounded chunks and left-joined to the occupied bins on (recording, bin),
   the partitioning the aggregate already has.

Means skip null and NaN column by column; an infinite value makes a mean
infinite and +inf with -inf give null.  Rows with a null time are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.binsize import BinRule, parse_binsize
from ..functions.timeparse import MICROS_PER_DAY, ntz_from_wall_micros

VALUE_COLUMNS = ("Ax", "Ay", "Az", "SVM")

# Bins generated per array when filling gaps; bounds the size of any one array.
FILL_CHUNK = 65_536




def floor_div(a: Column, b: Column | int) -> Column:
    """Integer division rounding toward minus infinity, exact for longs (``b`` > 0)."""
    b = F.lit(b) if isinstance(b, int) else b
    return F.call_function("div", a - F.pmod(a, b), b)


def _pick(rule: BinRule | Column, branches: dict) -> Column:
    """Expression for the rule's kind: only that branch for a literal rule, a
    ``CASE`` over kinds for a per-recording rule column."""
    if isinstance(rule, BinRule):
        return branches[rule.kind]()
    out = None
    for kind, make in branches.items():
        out = F.when(rule["kind"] == kind, make()) if out is None else out.when(rule["kind"] == kind, make())
    return out


def _field(rule: BinRule | Column, name: str) -> Column:
    if isinstance(rule, BinRule):
        return F.lit(int(getattr(rule, name))).cast("bigint") if name != "label_end" else F.lit(rule.label_end)
    return rule[name]


def with_cell(df: DataFrame, t_us: str, rule: BinRule | Column, out: str = "_cell") -> DataFrame:
    """Add the cell number of the wall-micros time ``t_us`` under ``rule``."""
    df = df.withColumn("_day", floor_div(F.col(t_us), MICROS_PER_DAY))
    day = F.col("_day")
    wd = F.pmod(day + 3, F.lit(7))  # 1970-01-01 was a Thursday; Monday = 0

    def week() -> Column:
        we = _field(rule, "week_end")
        return floor_div(day + F.pmod(we - wd, F.lit(7)) - (we - 3), F.lit(7))

    def month() -> Column:
        date = F.date_from_unix_date(day.cast("int"))
        m = (F.year(date) - 1970).cast("bigint") * 12 + F.month(date) - 1
        return floor_div(m, _field(rule, "months"))

    cell = _pick(rule, {
        "fixed": lambda: floor_div(F.col(t_us), _field(rule, "cell_us")),
        "week": week,
        "month": month,
        "bday": lambda: floor_div(day + 3, F.lit(7)) * 5 + F.least(wd, F.lit(4)),
    })
    return df.withColumn(out, cell).drop("_day")


def origin_of(first_cell: Column, rule: BinRule | Column) -> Column:
    """The recording's origin: 00:00 of its first day in micros for fixed rules,
    its first period for calendar rules; 0 when bins do not depend on it."""
    if isinstance(rule, BinRule) and not rule.needs_origin:
        return F.lit(0).cast("bigint")
    def fixed() -> Column:
        return floor_div(first_cell * _field(rule, "cell_us"), MICROS_PER_DAY) * MICROS_PER_DAY

    def cal() -> Column:
        return first_cell

    origin = _pick(rule, {"fixed": fixed, "week": cal, "month": cal, "bday": cal})
    if isinstance(rule, BinRule):
        return origin
    return F.when(~rule["needs_origin"], F.lit(0).cast("bigint")).otherwise(origin)


def bin_of(cell: Column, origin: Column, rule: BinRule | Column) -> Column:
    """Bin number of a cell, counted from the origin (consecutive bins differ by 1)."""
    n = _field(rule, "n")

    def fixed() -> Column:
        return floor_div(cell * _field(rule, "cell_us") - origin, _field(rule, "width_us"))

    if isinstance(rule, BinRule):
        if rule.kind == "fixed":
            return fixed()
        if rule.n == 1:
            return cell
        return -floor_div(origin - cell, n) if rule.label_end else floor_div(cell - origin, n)
    cal = F.when(rule["label_end"], -floor_div(origin - cell, n)).otherwise(floor_div(cell - origin, n))
    return F.when(rule["kind"] == "fixed", fixed()).otherwise(cal)


def with_label(df: DataFrame, k: str, origin: str, rule: BinRule | Column, out: str = "Time") -> DataFrame:
    """Add the TIMESTAMP_NTZ label of bin ``k``."""
    n = _field(rule, "n")
    df = df.withColumn("_q", F.col(origin) + F.col(k) * n)  # the bin's (last) period
    q = F.col("_q")

    def month_day() -> Column:
        months = _field(rule, "months")
        m = q * months + F.when(_field(rule, "label_end"), months - 1).otherwise(F.lit(0))
        first = F.make_date((floor_div(m, F.lit(12)) + 1970).cast("int"), (F.pmod(m, F.lit(12)) + 1).cast("int"), F.lit(1))
        return F.unix_date(F.when(_field(rule, "label_end"), F.last_day(first)).otherwise(first)).cast("bigint")

    micros = _pick(rule, {
        "fixed": lambda: F.col(origin) + F.col(k) * _field(rule, "width_us"),
        "week": lambda: (q * 7 + _field(rule, "week_end") - 3) * MICROS_PER_DAY,
        "month": lambda: month_day() * MICROS_PER_DAY,
        "bday": lambda: (floor_div(q, F.lit(5)) * 7 - 3 + F.pmod(q, F.lit(5))) * MICROS_PER_DAY,
    })
    return df.withColumn(out, ntz_from_wall_micros(micros)).drop("_q")


def _value_aggs(value_cols: Sequence[str], summed: bool) -> list[Column]:
    aggs = []
    for c in value_cols:
        if summed:
            aggs.append(F.sum(f"_s_{c}").alias(f"_s_{c}"))
            aggs.append(F.sum(f"_n_{c}").alias(f"_n_{c}"))
        else:
            v = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
            aggs.append(F.sum(v).alias(f"_s_{c}"))
            aggs.append(F.count(v).alias(f"_n_{c}"))
    return aggs


def value_sums(value_cols: Sequence[str]) -> list[Column]:
    """Aggregates that keep what means need: the sum and count of each column's values."""
    return _value_aggs(value_cols, summed=False)


def epochs_of_sums(sums: DataFrame, binsize: str | BinRule | Column, *, keys: Sequence[str] = ("recording_id",), time_us: str = "t_us",
                   value_cols: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Epoch means, empty bins included, from :func:`value_sums` per recording and small cell of
    time that starts at ``time_us`` and lies within one bin.  ``binsize`` is as for
    :func:`epoch_means`."""
    keys = list(keys)
    rule, literal, rule_col = _rule_of(binsize)
    carried = [] if literal else ["_rule"]
    if not literal:
        sums = sums.withColumn("_rule", rule_col)
    extent = _extent(sums, keys, time_us, rule, None if literal else rule, [])
    binned = with_cell(sums, time_us, rule).join(extent.select(*keys, "_origin"), keys)
    bins = binned.withColumn("_k", bin_of(F.col("_cell"), F.col("_origin"), rule)).groupBy(*keys, "_k").agg(*_value_aggs(value_cols, summed=True))
    return with_label(_fill(bins, extent, keys, carried, value_cols), "_k", "_origin", rule).select(*keys, "Time", *_means(value_cols))


def _means(value_cols: Sequence[str]) -> list[Column]:
    out = []
    for c in value_cols:
        m = F.when(F.col(f"_n_{c}") > 0, F.col(f"_s_{c}") / F.col(f"_n_{c}"))
        out.append(F.when(~F.isnan(m), m).alias(c))
    return out


def epoch_means(
    df: DataFrame,
    binsize: str | BinRule | Column = "3T",
    *,
    keys: Sequence[str] = ("recording_id",),
    time_us: str = "t_us",
    value_cols: Sequence[str] = VALUE_COLUMNS,
    fill: bool = True,
    extra_keys: Sequence[str] = (),
    extent_source: DataFrame | None = None,
) -> DataFrame:
    """Mean of ``value_cols`` per bin of each recording.

    ``df`` holds the recording key columns, the time as wall micros in
    ``time_us`` and the value columns.  ``binsize`` is a bin size string, a
    parsed :class:`BinRule`, or a struct column (see
    :data:`~actibin.functions.binsize.RULE_SCHEMA`) that is constant within a
    recording, for jobs where each recording has its own setting.  With
    ``fill`` every empty bin between a recording's first and last occupied
    bin is emitted with null means.  ``extra_keys`` are columns constant
    within a recording that are carried to the output.

    A recording's origin and bin range come from the least and greatest
    time of its rows.  ``extent_source`` may give a cheaper DataFrame with
    the same keys and times (and the rule and extra columns) to take them
    from -- e.g. the input of a band-pass rather than its output -- so that
    an expensive ``df`` is computed once.

    Returns the key columns, ``Time`` (TIMESTAMP_NTZ bin label), the means
    and the extra keys.
    """
    keys = list(keys)
    extra = list(extra_keys)
    rule, literal, rule_col = _rule_of(binsize)
    needs_origin = rule.needs_origin if literal else True
    carried = extra + ([] if literal else ["_rule"])

    src = df if extent_source is None else extent_source
    extent = _extent(src, keys, time_us, rule, rule_col, extra)

    # Rows without a time form a group with a null bin, which the join to
    # the recording's bins drops; a filter here would be pushed into (and
    # re-evaluate) the time parsing below.
    timed = df.select(
        *keys, *([] if literal else [rule_col.alias("_rule")]), F.col(time_us).alias("_t"),
        *[F.col(c) for c in value_cols]
    )
    timed = with_cell(timed, "_t", rule)
    if not needs_origin:
        ep = (timed.withColumn("_k", bin_of(F.col("_cell"), F.lit(0).cast("bigint"), rule))
              .groupBy(*keys, "_k").agg(F.count(F.lit(1)).alias("_rows"), *_value_aggs(value_cols, summed=False)))
    else:
        group = keys + ["_cell"] + ([] if literal else ["_rule"])
        cells = timed.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"), *_value_aggs(value_cols, summed=False))
        ep = (cells.join(extent.select(*keys, "_origin"), keys)
              .withColumn("_k", bin_of(F.col("_cell"), F.col("_origin"), rule))
              .groupBy(*keys, "_k")
              .agg(F.sum("_rows").alias("_rows"), *_value_aggs(value_cols, summed=True)))

    if fill:
        out = _fill(ep, extent, keys, carried, value_cols)
    else:
        out = ep.join(extent.select(*keys, "_origin", *carried), keys).where(F.col("_k").isNotNull())
    out = with_label(out, "_k", "_origin", rule)
    return out.select(*keys, "Time", *_means(value_cols), *extra)


def _rule_of(binsize):
    if isinstance(binsize, str):
        binsize = parse_binsize(binsize)
    if isinstance(binsize, BinRule):
        return binsize, True, None
    return F.col("_rule"), False, binsize


def _extent(src: DataFrame, keys, time_us, rule, rule_col, extra) -> DataFrame:
    """Per recording: origin, first and last bin number, and the carried columns."""
    literal = rule_col is None
    ext = src.groupBy(*keys).agg(
        F.min(time_us).alias("_tmin"), F.max(time_us).alias("_tmax"),
        *([] if literal else [F.first(rule_col).alias("_rule")]),
        *[F.first(c).alias(c) for c in extra],
    ).where(F.col("_tmin").isNotNull())
    ext = with_cell(ext, "_tmin", rule, out="_cmin")
    ext = with_cell(ext, "_tmax", rule, out="_cmax")
    ext = ext.withColumn("_origin", origin_of(F.col("_cmin"), rule))
    return (ext.withColumn("_kmin", bin_of(F.col("_cmin"), F.col("_origin"), rule))
            .withColumn("_kmax", bin_of(F.col("_cmax"), F.col("_origin"), rule))
            .drop("_tmin", "_tmax", "_cmin", "_cmax"))


def occupied_bins(
    df: DataFrame,
    binsize: str | BinRule | Column,
    *,
    keys: Sequence[str] = ("recording_id",),
    time_us: str = "t_us",
) -> tuple[DataFrame, BinRule | Column]:
    """Bins holding at least one timed row: the keys, bin number ``_k``
    (consecutive bins differ by 1), the recording's ``_origin`` and, for a
    per-recording rule, ``_rule``; plus the rule to label bins with
    :func:`with_label`."""
    keys = list(keys)
    rule, literal, rule_col = _rule_of(binsize)
    extent = _extent(df, keys, time_us, rule, rule_col, [])
    timed = df.select(*keys, *([] if literal else [rule_col.alias("_rule")]), F.col(time_us).alias("_t"))
    timed = with_cell(timed, "_t", rule)
    group = keys + ["_cell"] + ([] if literal else ["_rule"])
    cells = timed.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    ep = (cells.join(extent.select(*keys, "_origin"), keys)
          .withColumn("_k", bin_of(F.col("_cell"), F.col("_origin"), rule))
          .groupBy(*keys, "_k").agg(F.first("_origin").alias("_origin"),
                                    *([] if literal else [F.first("_rule").alias("_rule")])))
    return ep.where(F.col("_k").isNotNull()), rule


def _fill(ep: DataFrame, extent: DataFrame, keys: list[str], carried: list[str],
          value_cols: Sequence[str]) -> DataFrame:
    """Every bin from each recording's first to its last, left-joined to the
    occupied bins; bins of the recording's extent are generated in chunks of
    at most 65,536 so no single array is large."""
    chunks = extent.select(
        *keys, *carried, "_origin", "_kmin", "_kmax",
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             floor_div(F.col("_kmax") - F.col("_kmin"), F.lit(FILL_CHUNK)))).alias("_chunk"),
    )
    lo = F.col("_kmin") + F.col("_chunk") * FILL_CHUNK
    hi = F.least(F.col("_kmax"), lo + (FILL_CHUNK - 1))
    every = chunks.select(*keys, *carried, "_origin", F.explode(F.sequence(lo, hi)).alias("_k"))
    occupied = ep.select(*keys, "_k", *[c for v in value_cols for c in (f"_s_{v}", f"_n_{v}")])
    return every.join(occupied, keys + ["_k"], "left")
