"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skywatch.schema import BATCH_SECONDS, DESCENT_LIMIT, FLOOR_ALTITUDE, SPEED_LIMIT


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """True when a double is neither null nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.trim(col(c))


def strip_blank(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, ...)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def batch_number(broker_time: str | Column, seconds: int = BATCH_SECONDS) -> Column:
    """Index of the fixed-length broker batch holding a message."""
    return F.floor(F.unix_seconds(col(broker_time)) / seconds).cast("bigint")


def batch_end(broker_time: str | Column, seconds: int = BATCH_SECONDS) -> Column:
    """End of the broker batch holding a message; it stands in for the wall clock."""
    return F.timestamp_seconds((batch_number(broker_time, seconds) + 1) * seconds)


def steep_descent(vertical_rate: str | Column = "vertical_rate",
                  limit: float = DESCENT_LIMIT) -> Column:
    return F.coalesce(col(vertical_rate) < F.lit(limit), F.lit(False))


def low_airborne(baro_altitude: str | Column = "baro_altitude",
                 on_ground: str | Column = "on_ground",
                 floor: float = FLOOR_ALTITUDE) -> Column:
    """Below the floor while reported airborne; an unknown ground flag is not airborne."""
    airborne = F.coalesce(col(on_ground) == F.lit(False), F.lit(False))
    return F.coalesce((col(baro_altitude) < F.lit(floor)) & airborne, F.lit(False))


def overspeed(velocity: str | Column = "velocity", limit: float = SPEED_LIMIT) -> Column:
    return F.coalesce(col(velocity) > F.lit(limit), F.lit(False))


def rule_flag(descent: float = DESCENT_LIMIT, floor: float = FLOOR_ALTITUDE,
              speed: float = SPEED_LIMIT) -> Column:
    """Any safety rule broken; never null.  Expects zero-filled features."""
    return (steep_descent(limit=descent) | low_airborne(floor=floor)
            | overspeed(limit=speed))


def case_insensitive_pattern(text: str | Column) -> Column:
    """Java regular expression matching ``text`` case-insensitively, with Unicode folding."""
    return F.concat(F.lit("(?iu)"), col(text))


def valid_pattern(pattern: str | Column) -> Column:
    """True when the Java regex compiles; checked on the executors, never throws."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), col(pattern))
    return compiled.isNotNull()


# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC: the range a timestamp holds.
FIRST_EPOCH_SECOND = -62135596800
LAST_EPOCH_SECOND = 253402300799


def epoch_timestamp(seconds: str | Column) -> Column:
    """Epoch seconds as a timestamp; values no timestamp can hold become null instead of failing."""
    s = col(seconds)
    return F.when(s.between(FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND), F.timestamp_seconds(s))


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round half away from zero on the decimal value, not on binary noise.

    A mean such as 155.685 may come out of double arithmetic as
    155.68499999999998; snapping to 10 decimals first lets the half round up.
    """
    exact = F.round(col(c).try_cast("decimal(28,10)"), places).cast("double")
    return F.coalesce(exact, F.round(col(c), places))
