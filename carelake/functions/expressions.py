"""Column expressions used across the operators.

All are built from Spark's native functions so they stay inside whole-stage code
generation; none needs a Python UDF. Percentages are rounded with exact integer
arithmetic (half away from zero on the true quotient), so results do not depend on
how an engine rounds binary doubles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The person key: the low 64 bits of the MD5 of the UUID text, read unsigned, folded
# into 14 digits as (value mod 9*10^13) + 10^13.
PERSON_KEY_MODULUS = 90_000_000_000_000
PERSON_KEY_OFFSET = 10_000_000_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_person_id(uuid: Column | str, modulus: int = PERSON_KEY_MODULUS,
                      offset: int = PERSON_KEY_OFFSET) -> Column:
    """14-digit numeric key of a UUID text; NULL stays NULL.

    ``md5`` hashes the UTF-8 bytes and returns lower-case hex; the last 16 hex digits
    are the low 64 bits, converted unsigned through ``conv`` into a decimal(20,0).
    """
    low64 = F.conv(F.substring(F.md5(_col(uuid)), 17, 16), 16, 10).cast("decimal(20,0)")
    return (low64 % F.lit(modulus) + F.lit(offset)).cast("bigint")


def ts_ntz(value: dt.date | dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; a date means its midnight."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def mid_month_date(year: Column | str, month: Column | str) -> Column:
    """First of the month plus floor(days in month / 2): the 15th in February, else the 16th.

    NULL when either part is NULL or out of range, so an incomplete date never raises
    under ANSI mode.
    """
    y, m = _col(year), _col(month)
    valid = m.between(1, 12) & y.between(1, 9999)
    first = F.make_date(y.cast("int"), m.cast("int"), F.lit(1))
    return F.when(valid, F.date_add(first, F.floor(F.dayofmonth(F.last_day(first)) / 2).cast("int")))


# Life-stage bands: lower age bound (inclusive) and label, in age order.
LIFE_STAGES = (
    (0, "0-4"), (5, "5-11"), (12, "12-17"), (18, "18-24"), (25, "25-44"),
    (45, "45-64"), (65, "65-74"), (75, "75-84"), (85, "85+"),
)
LIFE_STAGE_LABELS = tuple(label for _, label in LIFE_STAGES)
UNKNOWN_STAGE = "Unknown"


def life_stage(age: Column | str, unknown: str | None = UNKNOWN_STAGE) -> Column:
    """Band label of an age in whole years; ``unknown`` for NULL or negative ages."""
    a = _col(age)
    expr = None
    for lower, label in reversed(LIFE_STAGES):
        expr = (F.when(a >= lower, F.lit(label)) if expr is None
                else expr.when(a >= lower, F.lit(label)))
    return expr.otherwise(F.lit(unknown))


def calendar_age(birth_year: Column | str, as_of: dt.date) -> Column:
    """Age as a difference of calendar years (the birth month is ignored)."""
    return (F.lit(as_of.year) - _col(birth_year)).cast("bigint")


def parse_code_number(text: Column | str) -> Column:
    """Tolerant integer parse: NULL instead of an error for text that is not a number."""
    return F.trim(_col(text)).try_cast("bigint")


def published_age(text: Column | str) -> Column:
    """Age of a published single-year label; ``95+`` counts as 95."""
    t = F.trim(_col(text))
    return F.when(t == "95+", F.lit(95)).otherwise(t.try_cast("bigint"))


def band_sort_key(label: Column | str) -> Column:
    """Leading age of a band label (``85+`` -> 85), else 999, for ordering bands."""
    lead = F.regexp_extract(_col(label), r"^(\d+)", 1)
    return F.coalesce(F.nullif(lead, F.lit("")).try_cast("int"), F.lit(999))


def fill_from(*columns: Column | str, default=None) -> Column:
    """First non-NULL value, with an optional default."""
    cols = [_col(c) for c in columns]
    if default is not None:
        cols.append(F.lit(default))
    return F.coalesce(*cols)


def rounded_ratio(num: Column | str, den: Column | str, digits: int = 2,
                  scale: int = 1) -> Column:
    """``round(scale * num / den, digits)`` exactly, half away from zero.

    ``num`` and ``den`` are integers. The quotient is formed with integer division on
    ``(2 * scale * 10^digits * |num| + |den|) div (2 * |den|)``, then signed and scaled
    back, so the result is the correctly rounded decimal. NULL when ``den`` is zero or
    either side is NULL.
    """
    n, d = _col(num).cast("decimal(38,0)"), _col(den).cast("decimal(38,0)")
    factor = F.lit(2 * scale * 10 ** digits).cast("decimal(38,0)")
    abs_q = F.call_function("div", factor * F.abs(n) + F.abs(d), F.lit(2) * F.abs(d))
    q = F.when((n < 0) != (d < 0), -abs_q).otherwise(abs_q)
    return F.when(d != 0, q.cast("double") / F.lit(float(10 ** digits)))


def percent(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """Rounded ``100 * num / den``; NULL when ``den`` is zero or NULL."""
    return rounded_ratio(num, den, digits, scale=100)


def pct_at_least(num: Column | str, den: Column | str, threshold: float) -> Column:
    """``|100 * num / den| >= threshold`` by cross-multiplying integers (den > 0)."""
    t100 = int(round(threshold * 100))
    n, d = _col(num).cast("decimal(38,0)"), _col(den).cast("decimal(38,0)")
    return F.when(d != 0, F.abs(n) * F.lit(10000) >= F.lit(t100) * F.abs(d))


def pct_above(num: Column | str, den: Column | str, threshold: float) -> Column:
    """``|100 * num / den| > threshold`` by cross-multiplying integers."""
    t100 = int(round(threshold * 100))
    n, d = _col(num).cast("decimal(38,0)"), _col(den).cast("decimal(38,0)")
    return F.when(d != 0, F.abs(n) * F.lit(10000) > F.lit(t100) * F.abs(d))


def grade(num: Column | str, den: Column | str, bands: Sequence[tuple[float, str]],
          below: str, inclusive_upper: bool = False) -> Column:
    """Label ``|100 * num / den|`` by ordered lower bounds, largest first.

    ``bands`` lists ``(lower_bound, label)`` from the highest bound down; a value under
    every bound gets ``below``. A zero or NULL denominator also falls through to
    ``below``, as the comparisons are NULL.
    """
    expr = None
    for bound, label in bands:
        test = pct_above(num, den, bound) if inclusive_upper else pct_at_least(num, den, bound)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(below))


def compact_count(n: Column | str) -> Column:
    """``1.2M``, ``3.4K`` or the plain number, rounding half up to one decimal."""
    v = _col(n).cast("bigint")

    def one_decimal(unit: int) -> Column:
        tenths = F.call_function("div", v * 20 + F.lit(unit), F.lit(2 * unit))
        return F.concat(F.call_function("div", tenths, F.lit(10)).cast("string"), F.lit("."),
                        (tenths % 10).cast("string"))

    return (F.when(v >= 1_000_000, F.concat(one_decimal(1_000_000), F.lit("M")))
            .when(v >= 1_000, F.concat(one_decimal(1_000), F.lit("K")))
            .otherwise(v.cast("string")))


# Characters repaired in exported text: the replacement character, the C1 and curly
# single quotes become a straight apostrophe; the C1 and curly double quotes become '"'.
SINGLE_QUOTE_LIKE = "�\u0092‘’"
DOUBLE_QUOTE_LIKE = "\u0093\u0094“”"


def repair_text(text: Column | str) -> Column:
    """Straighten typographic quotes and turn NULL into empty text."""
    return F.coalesce(
        F.translate(_col(text), SINGLE_QUOTE_LIKE + DOUBLE_QUOTE_LIKE,
                    "'" * len(SINGLE_QUOTE_LIKE) + '"' * len(DOUBLE_QUOTE_LIKE)),
        F.lit(""))


def elapsed_units(unit: str, start: Column | str, end: Column | str) -> Column:
    """Boundaries of ``unit`` (``YEAR``, ``DAY`` or ``HOUR``) crossed from ``start`` to ``end``.

    ``start`` is truncated to the unit first, so 23:59 to 00:01 crosses one day.
    """
    u = unit.upper()
    return F.timestamp_diff(u, F.date_trunc(u.lower(), _col(start)), _col(end))


def whole_hours_between(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from ``start`` to ``end`` (start truncated to the hour)."""
    return elapsed_units("HOUR", start, end)


def details_json(**fields: Column) -> Column:
    """Pack named metric columns into JSON text."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]))
