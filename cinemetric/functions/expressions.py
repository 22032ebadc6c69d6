"""Keys, labels, rounding and time buckets used by the models and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinemetric.functions.parsing import _col, parse_int

PIPE = "|"

# Label values of the decoded code columns, as they appear in the fact table.
SEEN_LABELS = {1: "Yes", 0: "No", -1: "Ignored/No Response"}
SEEN_UNKNOWN = "Unknown"
IGNORED_LABEL = "Ignored/No Response"

CONFIDENCE_HIGH = "High Confidence"
CONFIDENCE_MEDIUM = "Medium Confidence"
CONFIDENCE_LOW = "Low Confidence"
CONFIDENCE_NONE = "Not Specified"

SOURCE_LABELS = {1: "Broad Sampling", 2: "Elicitation w/ Recommendation", 3: "Sample New Movies"}
SOURCE_OTHER = "Other"

ORIGIN_ELICITED = "ELICITED"
ORIGIN_HISTORY = "HISTORY_FALLBACK"
ORIGIN_EXPECTATION = "EXPECTATION_ONLY"

NO_GENRES = "(no genres listed)"

# Full English weekday names, Sunday first, as the heatmap columns.
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def md5_hex(c: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 text; NULL stays NULL."""
    return F.md5(_col(c))


def movie_key(movie_id_text: Column | str) -> Column:
    """Surrogate movie key: MD5 of the raw movieId text."""
    return md5_hex(movie_id_text)


def rating_key(user_text: Column | str, movie_text: Column | str, ts_text: Column | str) -> Column:
    """Surrogate rating key: MD5 of the three raw texts joined by pipes.

    ``concat`` propagates NULL, so a missing part gives a NULL key.
    """
    return F.md5(F.concat(_col(user_text), F.lit(PIPE), _col(movie_text), F.lit(PIPE), _col(ts_text)))


def decode(code: Column, labels: dict[int, str], other: str) -> Column:
    """Searched CASE over integer codes; anything else gets ``other``."""
    expr = None
    for value, label in labels.items():
        expr = (F.when(code == value, label) if expr is None else expr.when(code == value, label))
    return expr.otherwise(other)


def seen_label(is_seen_text: Column | str) -> Column:
    return decode(parse_int(is_seen_text), SEEN_LABELS, SEEN_UNKNOWN)


def confidence_label(certainty_text: Column | str) -> Column:
    n = parse_int(certainty_text)
    return (F.when(n >= 4, CONFIDENCE_HIGH)
            .when(n.between(2, 3), CONFIDENCE_MEDIUM)
            .when(n == 1, CONFIDENCE_LOW)
            .otherwise(CONFIDENCE_NONE))


def source_label(source_text: Column | str) -> Column:
    return decode(parse_int(source_text), SOURCE_LABELS, SOURCE_OTHER)


def round_half_away(x: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    The value is rounded as it prints: ``4.015`` gives ``4.02``. Scaling it
    first would not do, as ``4.015 * 100`` is a little under ``401.5``.
    """
    return F.round(_col(x), places)


def round2(x: Column | str) -> Column:
    return round_half_away(x, 2)


def month_start(ts: Column | str) -> Column:
    """First day (DATE) of the UTC month of a timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hour_range(ts: Column | str, bucket_hours: int = 3) -> Column:
    """Label of the ``bucket_hours``-wide bucket of the hour, e.g. ``'03:00 - 06:00'``."""
    start = F.floor(F.hour(_col(ts)) / bucket_hours) * bucket_hours
    return F.concat(_two_digits(start), F.lit(":00 - "), _two_digits(start + bucket_hours), F.lit(":00"))


def _two_digits(v: Column) -> Column:
    return F.lpad(v.cast("string"), 2, "0")


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name of a timestamp (session time zone, UTC)."""
    return F.date_format(_col(ts), "EEEE")
