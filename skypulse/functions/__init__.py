"""Column functions: event-time parsing, bands, zones, flags and display text.

Every function returns a `Column` built from Spark's own expressions, so it stays inside
whole-stage code generation wherever it is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of event times on the wire: ISO-8601 with a `+hh:mm` offset or `Z`, and an optional fraction.
ISO_EVENT_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Layout of observation times in the historical table: local wall time, no zone.
HISTORY_TIME = "yyyy-MM-dd HH:mm"

# Humidity zones of the reports, right-closed: (0, 30], (30, 60], (60, 85], (85, 100].
HUMIDITY_ZONE_EDGES = (0, 30, 60, 85, 100)
HUMIDITY_ZONE_LABELS = ("Dry (<30%)", "Moderate (30-60%)", "Humid (60-85%)", "Very Humid (>85%)")

# PM2.5 bands: good below 15, moderate from 15 to below 35, unhealthy from 35.
PM25_BAND_EDGES = (15.0, 35.0)
PM25_BAND_LABELS = ("good", "moderate", "unhealthy")

# Status texts of the sequence model: warm-up with the fill level, then active inference.
BUFFERING_TEXT = "Buffering Sequence ({k}/{n})"
ACTIVE_TEXT = "Active LSTM Drift Inference"

VOLATILITY_THRESHOLD = 1.0
ANOMALY_WEIGHT = 25.0
PM25_WEIGHT_OFFSET = 5.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c) -> Column:
    """ISO-8601 text with an offset or `Z` to a UTC timestamp; anything else is null.

    Digits of the fraction beyond microseconds are cut off.
    """
    return F.try_to_timestamp(F.regexp_replace(_col(c), r"(\.\d{6})\d+", "$1"), F.lit(ISO_EVENT_TIME))


def parse_history_time(c) -> Column:
    """`yyyy-MM-dd HH:mm` wall time, read as UTC; any other layout is null."""
    return F.try_to_timestamp(_col(c), F.lit(HISTORY_TIME))


def month_of(ts) -> Column:
    return F.month(_col(ts)).cast("int")


def hour_of(ts) -> Column:
    return F.hour(_col(ts)).cast("int")


def iso_micros_text(ts) -> Column:
    """UTC timestamp as `yyyy-MM-ddTHH:mm:ss.ffffff+00:00`, always six fraction digits."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_present(c) -> Column:
    """True when a value is neither null nor NaN (NaN only exists for floating types)."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def clamp_non_negative(c, nan_to_zero: bool = False) -> Column:
    """Negative values become 0.0; null stays null. Optionally NaN becomes 0.0 as well."""
    c = _col(c)
    cond = c < 0
    if nan_to_zero:
        cond = cond | F.isnan(c)
    return F.when(cond, F.lit(0.0)).otherwise(c)


def pm25_band(c, edges=PM25_BAND_EDGES, labels=PM25_BAND_LABELS) -> Column:
    c = nan_to_null(c)
    low, high = edges
    return (
        F.when(c < low, labels[0])
        .when(c < high, labels[1])
        .when(c >= high, labels[2])
    )


def humidity_zone(c, edges=HUMIDITY_ZONE_EDGES, labels=HUMIDITY_ZONE_LABELS) -> Column:
    """Right-closed zones; a value on no zone (0, negative, above the top edge, null) is null."""
    c = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def humidity_zone_order(c, edges=HUMIDITY_ZONE_EDGES) -> Column:
    c = _col(c)
    expr = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def volatility_flag(c, threshold: float = VOLATILITY_THRESHOLD) -> Column:
    """True iff the volatility, rounded to 9 decimals, is strictly above the threshold."""
    c = nan_to_null(c)
    return F.coalesce(F.round(c, 9) > F.lit(threshold), F.lit(False))


def map_point_weight(is_anomaly, pm25) -> Column:
    return F.when(_col(is_anomaly), F.lit(ANOMALY_WEIGHT)).otherwise(_col(pm25) + F.lit(PM25_WEIGHT_OFFSET))


def buffer_status(fill, n: int = 10) -> Column:
    fill = _col(fill)
    return F.when(fill < n, F.format_string(BUFFERING_TEXT.format(k="%d", n=n), fill)).otherwise(F.lit(ACTIVE_TEXT))


def buffer_fill(status, n: int = 10) -> Column:
    """Fill level behind a status text: k for the warm-up text, n for the active text, else null."""
    status = _col(status)
    k = F.regexp_extract(status, r"^Buffering Sequence \(([1-9])/" + str(n) + r"\)$", 1)
    return (
        F.when(status == F.lit(ACTIVE_TEXT), F.lit(n))
        .when(k != "", k.cast("int"))
        .cast("int")
    )


def thousands(c) -> Column:
    """Integer with a comma every three digits."""
    return F.format_number(_col(c).cast("long"), 0)


def one_decimal_text(c) -> Column:
    """Round half to even to one decimal and always print one decimal digit; null is `N/A`."""
    return F.coalesce(F.format_string("%.1f", F.bround(_col(c), 1)), F.lit("N/A"))


def time_of_day_text(ts) -> Column:
    return F.coalesce(F.date_format(_col(ts), "HH:mm:ss"), F.lit("N/A"))
