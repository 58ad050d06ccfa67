"""Column builders shared by the jobs. All are built-in Spark expressions (no Python UDFs), so
they stay inside whole-stage code generation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c) -> Column:
    """Integer read from text after trimming spaces; NULL when the text is not an integer."""
    return F.trim(_col(c)).try_cast("int")


def number_text(c) -> Column:
    """Double read from decimal text after trimming spaces; NULL for anything else, type suffixes
    such as ``12.5d`` included."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def is_finite(c) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def exact_sum(c, scale: int = 2) -> Column:
    """Sum of a double column holding values with at most ``scale`` decimals, computed in
    decimal arithmetic and returned as double.

    Summing doubles directly makes the last digits depend on how rows are partitioned;
    the decimal sum is the same on every run and every cluster size.
    """
    return F.sum(_col(c).cast(f"decimal(20,{scale})")).cast("double")


def percent_change(current, previous) -> Column:
    """(current - previous) / previous * 100, unrounded; NULL when previous is NULL or 0."""
    cur, prev = _col(current), _col(previous)
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def order_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone (computed on epoch
    seconds)."""
    seconds = F.unix_seconds(_col(ts).cast("timestamp"))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


# 1970-01-05 00:00 UTC, the first Monday of the epoch, and the length of a week in seconds.
FIRST_MONDAY_SECONDS = 4 * 86400
WEEK_SECONDS = 7 * 86400


def week_start(ts) -> Column:
    """Monday 00:00 UTC of the week holding ``ts``, as a timestamp, whatever the session time
    zone (computed on epoch seconds)."""
    seconds = F.unix_seconds(_col(ts).cast("timestamp"))
    start = F.floor((seconds - F.lit(FIRST_MONDAY_SECONDS)) / F.lit(WEEK_SECONDS)) * F.lit(WEEK_SECONDS) \
        + F.lit(FIRST_MONDAY_SECONDS)
    return F.timestamp_seconds(start)


def to_utc(ts, source_tz: str = "UTC") -> Column:
    """Read a zoneless timestamp as wall-clock time in ``source_tz`` and return UTC wall-clock
    time. With the default the value is unchanged."""
    if source_tz == "UTC":
        return _col(ts)
    return F.convert_timezone(F.lit(source_tz), F.lit("UTC"), _col(ts))


def parse_local_timestamp(text) -> Column:
    """Zoneless timestamp from 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss' text; NULL stays
    NULL and any other text fails the job (ANSI cast)."""
    return F.replace(_col(text), F.lit("T"), F.lit(" ")).cast("timestamp_ntz")


# Conversion rate applied to every currency other than exact 'USD'.
DEFAULT_USD_RATE = Decimal("0.012")


def amount_usd(amount, currency, rate: Decimal = DEFAULT_USD_RATE) -> Column:
    """Amount in US dollars at two decimals: unchanged for currency exactly 'USD', otherwise
    (also NULL, 'usd', 'USD ') times ``rate`` rounded half up to cents."""
    amt = _col(amount)
    converted = F.round(amt * F.lit(rate), 2)
    return (F.when(_col(currency) == F.lit("USD"), amt)
            .otherwise(converted)
            .cast("decimal(10,2)"))


def currency_mismatch_flag(currency) -> Column:
    """True for a non-NULL currency other than exactly 'USD'; false for 'USD' and NULL."""
    return F.coalesce(_col(currency) != F.lit("USD"), F.lit(False))


def load_date_stamp(run_date=None) -> Column:
    """Date of the load: the run's logical date when given, else today."""
    if run_date is None:
        return F.current_date()
    return F.lit(str(run_date)).cast("date")


def all_not_null(cols) -> Column:
    """Conjunction of ``isNotNull`` over ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & _col(c).isNotNull()
    return cond


def any_null(cols) -> Column:
    """Disjunction of ``isNull`` over ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | _col(c).isNull()
    return cond
