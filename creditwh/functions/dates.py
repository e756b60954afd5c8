"""Column expressions that decode the extracts' compact date encodings.

Three encodings occur in the raw extracts:

* ``YYMMDD`` text for loan and posting dates, where leading zeros may be
  missing.  Two-digit years 00-68 mean 20YY and 69-99 mean 19YY (the common
  ``%y`` pivot).  Invalid values become NULL.
* ``YYMMDD hh:mm:ss`` stamps for card issue dates.  Only the first six
  characters count; the same century pivot applies; an invalid value fails
  the job.
* Birth numbers ``YYMMDD`` where women have 50 added to the month and the
  year is always 19YY.  An impossible date fails the job.

Everything is a built-in expression, so decoding stays inside whole-stage
code generation; failures use ``raise_error`` and therefore do not depend on
the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years below this value belong to the 2000s, the rest to the 1900s.
CENTURY_PIVOT = 69

_DIGITS_1_TO_6 = r"^[0-9]{1,6}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def padded_yymmdd(c: Column | str) -> Column:
    """Left-pad raw digits with zeros to six characters."""
    return F.lpad(_col(c), 6, "0")


def is_short_digit_code(c: Column | str) -> Column:
    """True when the text is one to six ASCII digits."""
    return _col(c).rlike(_DIGITS_1_TO_6)


def _name(c: str) -> str:
    """SQL for a column name; a dotted name addresses a struct field."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in c.split("."))


def _century_sql(yymmdd_sql: str) -> str:
    return (
        f"concat(CASE WHEN int(substring({yymmdd_sql}, 1, 2)) < {CENTURY_PIVOT} "
        f"THEN '20' ELSE '19' END, {yymmdd_sql})"
    )


def yymmdd_to_date_sql(name: str) -> str:
    raw = _name(name)
    padded = f"lpad({raw}, 6, '0')"
    return (
        f"CASE WHEN {raw} RLIKE '^[0-9]{{1,6}}$' "
        f"THEN try_to_date({_century_sql(padded)}, 'yyyyMMdd') END"
    )


def card_issue_date_sql(name: str) -> str:
    raw = _name(name)
    head = f"substring({raw}, 1, 6)"
    parsed = f"CASE WHEN {head} RLIKE '^[0-9]{{6}}$' THEN try_to_date({_century_sql(head)}, 'yyyyMMdd') END"
    return (
        f"CASE WHEN {raw} IS NOT NULL AND ({parsed}) IS NULL "
        f"THEN raise_error(concat('invalid card issue stamp: ', {raw})) ELSE {parsed} END"
    )


def checked_birth_number_sql(name: str) -> str:
    raw = _name(name)
    return (
        f"CASE WHEN {raw} IS NOT NULL AND NOT {raw} RLIKE '^[0-9]{{1,6}}$' "
        f"THEN raise_error(concat('birth number is not 1 to 6 digits: ', {raw})) ELSE {raw} END"
    )


def birth_number_date_sql(name: str) -> str:
    checked = checked_birth_number_sql(name)
    padded = f"lpad({checked}, 6, '0')"
    month = f"int(substring({padded}, 3, 2))"
    text = (
        f"concat('19', substring({padded}, 1, 2), "
        f"lpad(string(CASE WHEN {month} > 50 THEN {month} - 50 ELSE {month} END), 2, '0'), "
        f"substring({padded}, 5, 2))"
    )
    parsed = f"try_to_date({text}, 'yyyyMMdd')"
    raw = _name(name)
    return (
        f"CASE WHEN {raw} IS NOT NULL AND {parsed} IS NULL "
        f"THEN raise_error(concat('impossible birth date in birth number: ', {raw})) ELSE {parsed} END"
    )


def gender_sql(name: str) -> str:
    checked = checked_birth_number_sql(name)
    return (
        f"CASE WHEN {checked} IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN int(substring(lpad({_name(name)}, 6, '0'), 3, 2)) > 50 THEN 'Female' ELSE 'Male' END"
    )


def _with_century(yymmdd: Column) -> Column:
    yy = F.substring(yymmdd, 1, 2).cast("int")
    century = F.when(yy < CENTURY_PIVOT, F.lit("20")).otherwise(F.lit("19"))
    return F.concat(century, yymmdd)


def yymmdd_to_date(c: Column | str) -> Column:
    """Decode ``YYMMDD`` text (zeros possibly dropped) into a date.

    NULL, empty, non-digit, over-long and impossible values give NULL.
    """
    if isinstance(c, str):
        return F.expr(yymmdd_to_date_sql(c))
    raw = _col(c)
    padded = padded_yymmdd(raw)
    return F.when(
        is_short_digit_code(raw), F.try_to_date(_with_century(padded), "yyyyMMdd")
    )


def card_issue_date(c: Column | str) -> Column:
    """Decode a ``YYMMDD hh:mm:ss`` stamp from its first six characters.

    A non-NULL stamp that yields no valid date fails the job.
    """
    if isinstance(c, str):
        return F.expr(card_issue_date_sql(c))
    raw = _col(c)
    head = F.substring(raw, 1, 6)
    parsed = F.when(
        head.rlike(r"^[0-9]{6}$"), F.try_to_date(_with_century(head), "yyyyMMdd")
    )
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("invalid card issue stamp: "), raw)),
    ).otherwise(parsed)


def birth_month_digits(c: Column | str) -> Column:
    """The two month digits of a birth number, women's +50 included."""
    return F.substring(padded_yymmdd(c), 3, 2).cast("int")


def checked_birth_number(c: Column | str) -> Column:
    """The birth number itself, failing the job unless it is 1-6 digits."""
    raw = _col(c)
    return F.when(
        raw.isNotNull() & ~is_short_digit_code(raw),
        F.raise_error(F.concat(F.lit("birth number is not 1 to 6 digits: "), raw)),
    ).otherwise(raw)


def birth_number_date(c: Column | str) -> Column:
    """Decode a birth number into a date: year 19YY, month less 50 for women.

    A non-NULL birth number that gives an impossible date fails the job.
    """
    if isinstance(c, str):
        return F.expr(birth_number_date_sql(c))
    raw = checked_birth_number(c)
    padded = padded_yymmdd(raw)
    month = F.substring(padded, 3, 2).cast("int")
    real_month = F.when(month > 50, month - 50).otherwise(month)
    text = F.concat(
        F.lit("19"),
        F.substring(padded, 1, 2),
        F.lpad(real_month.cast("string"), 2, "0"),
        F.substring(padded, 5, 2),
    )
    parsed = F.try_to_date(text, "yyyyMMdd")
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("impossible birth date in birth number: "), raw)),
    ).otherwise(parsed)
