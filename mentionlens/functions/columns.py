"""Expression helpers: rounding, exact means, keys and label cleaning.

All helpers return Columns, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores and ratios are summed in this decimal so that a mean does not depend
# on the order rows arrive in; 21 integer digits leave room for ~10^20.
DEC = "decimal(38,17)"

# Characters stripped by label trimming: space and no-break space.
LABEL_PAD = "  "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, places: int) -> Column:
    """rN(x): x * 10^N in double, rounded half away from zero, divided by 10^N."""
    scale = float(10**places)
    return F.round(_col(c).cast("double") * F.lit(scale), 0) / F.lit(scale)


def exact_mean(c) -> Column:
    """Mean whose sum is exact: sum in decimal, divide in double.

    NULL inputs are ignored; the mean of no values is NULL.
    """
    c = _col(c)
    return F.try_divide(F.sum(c.cast(DEC)).cast("double"), F.count(c).cast("double"))


def ratio(numerator, denominator) -> Column:
    """Double division that gives NULL instead of failing on a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def surrogate_key(*cols) -> Column:
    """MD5 hex of the values as text joined by '|', NULL taken as empty text.

    Timestamps render as 'YYYY-MM-DD HH:MM:SS' with trailing fraction zeros
    dropped, which is Spark's own cast to string.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def upper_keep_sharp_s(c) -> Column:
    """Upper case that maps 'ß' to capital 'ẞ' instead of expanding it to 'SS'."""
    return F.upper(F.translate(_col(c), "ß", "ẞ"))


def trim_spaces(c) -> Column:
    """Trim spaces and no-break spaces from both ends."""
    return F.btrim(_col(c), F.lit(LABEL_PAD))


def brand_label(c) -> Column:
    """Upper-cased, trimmed label; apply to an NFC-normalised column."""
    return trim_spaces(upper_keep_sharp_s(c))


def sentiment_category(score, positive: float = 0.5, negative: float = -0.5) -> Column:
    """'positive' at or above the positive threshold, 'negative' at or below
    the negative one, else 'neutral'."""
    s = _col(score)
    return (
        F.when(s >= F.lit(positive), "positive")
        .when(s <= F.lit(negative), "negative")
        .otherwise("neutral")
    )


def count_if(cond: Column) -> Column:
    """Number of rows where the condition is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def epoch_to_timestamp_ntz(seconds) -> Column:
    """Epoch seconds (fractional) to a zone-less UTC timestamp, microseconds kept."""
    micros = F.round(_col(seconds).cast("double") * F.lit(1e6), 0).cast("long")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros, epoch)


def monday_on_or_before(d) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(d).cast("timestamp_ntz")).cast("date")
