"""Device time stamps as wall-clock time.

Time is carried through the engine as integer microseconds since
1970-01-01 00:00 of the wall clock ("wall micros"), computed by plain
arithmetic on the parsed fields.  Spark's own TIMESTAMP_NTZ helpers that go
through the session time zone (``timestampdiff``, casts to TIMESTAMP) are
off by an hour inside a daylight-saving gap, so they are never used for
arithmetic.  ``timestampadd`` on TIMESTAMP_NTZ is zone-free and turns wall
micros back into a TIMESTAMP_NTZ column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


# Accepted device time text: date, a space or T, time of day, an optional
# fraction of 1 to 6 digits and an optional zone suffix, which is ignored.
# One pass that both validates and normalises: a valid text becomes
# "<date> <time>Z", anything else (the second alternative) becomes " Z",
# which no cast accepts.
_NORMALISE = (
    r"(?s)^(?:(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:\d{2})?|.*)$"
)

WHITE_SPACE = " \t\n\r\f\v"


def _strip(col: Column) -> Column:
    return F.btrim(col, F.lit(WHITE_SPACE))


def wall_micros_from_text(text: Column) -> Column:
    """Wall micros of a device time text, or null when it is not a valid time.

    The zone suffix is ignored, keeping the written wall-clock time.  Null,
    empty and junk texts (``NaT``, ``0000-00-00 ...``, ``--:--:--``),
    impossible dates and out-of-range clock fields all give null.  The
    normalised text is read as a UTC instant, so its epoch micros are the
    wall micros whatever the session time zone.
    """
    utc = F.regexp_replace(_strip(text), _NORMALISE, "$1 $2Z").try_cast("timestamp")
    return F.unix_micros(utc)


def wall_micros_from_nanos(nanos: Column) -> Column:
    """Wall micros of a count of nanoseconds since 1970-01-01 00:00, rounded down.

    Refers to ``nanos`` several times: pass a column reference, not an expression.
    """
    whole = F.call_function("div", nanos, F.lit(1000))
    return F.when(nanos % 1000 < 0, whole - 1).otherwise(whole)


def wall_micros_from_pattern(text: Column, pattern: str) -> Column:
    """Wall micros of a time text written in a datetime ``pattern`` without a zone,
    such as ``MM/dd/yyyy HH:mm:ss``; null when the text does not follow it."""
    utc = F.try_to_timestamp(F.concat(_strip(text), F.lit(" Z")), F.lit(f"{pattern} X"))
    return F.unix_micros(utc)


def parse_time(text: Column) -> Column:
    """TIMESTAMP_NTZ of a device time text; see :func:`wall_micros_from_text`."""
    return ntz_from_wall_micros(wall_micros_from_text(text))


def wall_micros_from_ntz(ts: Column) -> Column:
    """Wall micros of a TIMESTAMP_NTZ column, by field extraction (zone-free).

    Refers to ``ts`` several times: pass a column reference, not an expression.
    """
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(MICROS_PER_DAY)
        + (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * F.lit(MICROS_PER_SECOND)
        + (F.date_part(F.lit("SECOND"), ts) * F.lit(MICROS_PER_SECOND)).cast("bigint")
    )


def ntz_from_wall_micros(micros: Column) -> Column:
    """TIMESTAMP_NTZ holding the given wall micros (zone-free)."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def with_parsed_time(df: DataFrame, text: str, time_col: str = "Time", micros_col: str = "t_us") -> DataFrame:
    """Add ``t_us`` (wall micros) and ``Time`` (TIMESTAMP_NTZ) parsed from column ``text``."""
    return df.withColumn(micros_col, wall_micros_from_text(F.col(text))).withColumn(
        time_col, ntz_from_wall_micros(F.col(micros_col)))
