"""Type conformance expressions used when extracts are loaded.

The warehouse declares money and rates as whole-number decimals of at most
ten digits and text as at most 255 characters (40 for a few codes).  These
expressions coerce a column and fail the job on a violation.  The checks are
explicit ``raise_error`` calls, so they hold whatever the session's ANSI
setting is, and they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(10,0)"
MAX_WHOLE = 9_999_999_999
TEXT_LIMIT = 255
CODE_LIMIT = 40


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _name(c: str) -> str:
    """SQL for a column name; a dotted name addresses a struct field."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in c.split("."))


def _text(label: str) -> str:
    return label.replace("'", "")


# Values are first rounded into decimal(18,0): it is held in a long, so the
# check stays on Spark's fast decimal path, and anything wider than ten
# digits fails anyway.
CHECK_WIDTH = "DECIMAL(18,0)"


def whole_units_sql(value_sql: str, label: str) -> str:
    """SQL for :func:`whole_units` over an SQL value expression."""
    wide = f"try_cast({value_sql} AS {CHECK_WIDTH})"
    return (
        f"CASE WHEN {value_sql} IS NOT NULL AND {wide} IS NULL "
        f"THEN raise_error(concat('{_text(label)} is not a number of at most ten digits: ', "
        f"cast({value_sql} AS STRING))) "
        f"WHEN abs({wide}) > {MAX_WHOLE} "
        f"THEN raise_error(concat('{_text(label)} needs more than ten digits: ', cast({value_sql} AS STRING))) "
        f"ELSE CAST({wide} AS {WHOLE}) END"
    )


def bounded_text_sql(value_sql: str, limit: int, label: str) -> str:
    """SQL for :func:`bounded_text` over an SQL value expression."""
    return (
        f"CASE WHEN char_length({value_sql}) > {limit} "
        f"THEN raise_error('{_text(label)} exceeds {limit} characters') ELSE {value_sql} END"
    )


def empty_to_null_sql(name: str) -> str:
    return f"nullif({_name(name)}, '')"


def whole_units(c: Column | str, name: str | None = None) -> Column:
    """Round a number (or numeric text) half away from zero to decimal(10,0).

    Fails on non-numeric text and on values that need more than ten digits.
    NULL stays NULL.
    """
    label = name or "value"
    if isinstance(c, str):
        return F.expr(whole_units_sql(_name(c), label))
    raw = _col(c)
    wide = raw.try_cast(CHECK_WIDTH)
    return F.when(
        raw.isNotNull() & wide.isNull(),
        F.raise_error(F.concat(F.lit(f"{label} is not a number of at most ten digits: "), raw.cast("string"))),
    ).when(
        F.abs(wide) > MAX_WHOLE,
        F.raise_error(F.concat(F.lit(f"{label} needs more than ten digits: "), raw.cast("string"))),
    ).otherwise(wide.cast(WHOLE))


def bounded_text(c: Column | str, limit: int = TEXT_LIMIT, name: str | None = None) -> Column:
    """Keep text as is, failing when it exceeds ``limit`` characters."""
    label = name or "text"
    if isinstance(c, str):
        return F.expr(bounded_text_sql(_name(c), limit, label))
    raw = _col(c)
    return F.when(
        F.char_length(raw) > limit,
        F.raise_error(F.lit(f"{label} exceeds {limit} characters")),
    ).otherwise(raw)
