"""Date and time expressions that are independent of the session time zone.

All timestamps are timezone-naive UTC (`timestamp_ntz`). Spark's `date_format`, `date_trunc`
and `timestampdiff` convert these values through the session time zone, which shifts them around
daylight saving transitions, so this module avoids those functions.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400
# The resolution of Spark timestamps.
ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"

# The ISO 8601 format that devices almost always send, which Spark can cast directly.
_COMMON_ISO_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)
# Any ISO 8601 calendar, ordinal or week date, basic or extended, with optional time and offset.
_FULL_ISO_PATTERN = (
    r"\A(\d{4})-?(?:(\d\d)-?(\d\d)|(\d{3})|W(\d\d)-?([1-7]))"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
# The capture groups above, with optional numbers zero-prefixed so that missing ones parse as 0.
_ISO_PARTS_REPLACEMENT = "$1 0$2 0$3 0$4 0$5 0$6 0$7 0$8 0$9 0.$10 $11"
# Normalize the captured parts to the common format. 24:00 rolls over to 00:00 on the next day.
_ISO_NORMALIZE_SQL = """transform(transform(array(split(regexp_replace({text}, r'{any}', '{parts}'), ' ')),
    p -> struct(p, make_date(int(p[0]), 1, 1) + int(p[3]) - 1 AS ordinal,
                trunc(make_date(int(p[0]), 1, 4), 'week') + 7 * int(p[4]) + int(p[5]) - 8 AS weekly,
                p[6] || p[7] || p[8] || p[9] RLIKE '^024[0.]*$' AS ends_day)),
    t -> format_string('%sT%02d:%02d:%02d%s0%s',
        string(CASE WHEN year(t.ordinal) = int(t.p[0]) THEN t.ordinal
                    WHEN weekofyear(t.weekly) = int(t.p[4]) THEN t.weekly
                    ELSE try_cast(concat_ws('-', t.p[0], int(t.p[1]), int(t.p[2])) AS date)
               END + int(t.ends_day)),
        if(t.ends_day, 0, int(t.p[6])), int(t.p[7]), int(t.p[8]), substr(t.p[9], 2),
        if(t.p[10] = '', 'Z', t.p[10])))[0]"""


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal_sql(timestamp: datetime) -> str:
    """Format a naive UTC datetime as a SQL `TIMESTAMP_NTZ` literal."""
    if timestamp.tzinfo:
        raise ValueError(f"times are given in UTC without a zone, not as {timestamp}")
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a literal column."""
    return F.expr(timestamp_literal_sql(timestamp))


def to_date_string(timestamp_col: str) -> Column:
    """Format a timestamp column as yyyy-MM-dd."""
    return F.expr(f"string(date({timestamp_col}))")


def on_or_after(date_col: str, cutoff: datetime) -> Column:
    """Return whether a yyyy-MM-dd column is on or after the date of `cutoff`. Supports partition pruning."""
    return F.col(date_col) >= cutoff.date().isoformat()


def epoch_days(date_col: str) -> Column:
    """Return days since the Unix epoch for a timestamp or yyyy-MM-dd column."""
    return F.expr(f"unix_date(date({date_col}))")


def week_start(date_col: str) -> Column:
    """Truncate a yyyy-MM-dd column to the Monday of its week, in the same format."""
    return F.expr(f"string(trunc(date({date_col}), 'week'))")


def _time_of_day(timestamp_col: str) -> Column:
    return F.expr(f"{timestamp_col} - CAST(date({timestamp_col}) AS timestamp_ntz)")


def epoch_seconds(timestamp_col: str) -> Column:
    """Return whole seconds since the Unix epoch, rounding down even for timestamps before 1970."""
    midnight_seconds = epoch_days(timestamp_col).cast("bigint") * SECONDS_PER_DAY
    return midnight_seconds + _time_of_day(timestamp_col).cast("bigint")


def epoch_micros(timestamp_col: str) -> Column:
    """Return microseconds since the Unix epoch."""
    midnight_micros = epoch_days(timestamp_col).cast("bigint") * (
        SECONDS_PER_DAY * 1_000_000
    )
    return midnight_micros + (_time_of_day(timestamp_col) * 1_000_000).cast("bigint")


def time_bucket(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return a timestamp's bucket index, for buckets of `bucket_seconds` counted from the Unix epoch."""
    return F.floor(epoch_seconds(timestamp_col) / bucket_seconds)


def to_utc_ntz(timestamp_ltz: Column) -> Column:
    """Convert a timezone-aware `timestamp` to a UTC `timestamp_ntz`."""
    return timestamp_literal(EPOCH) + F.expr(ONE_MICROSECOND) * F.unix_micros(
        timestamp_ltz
    )


def parse_iso(text_col: str) -> Column:
    """Parse ISO 8601 strings as UTC timestamps, returning null if invalid. A missing offset means UTC."""
    normalized = F.expr(
        _ISO_NORMALIZE_SQL.format(
            text=text_col, any=_FULL_ISO_PATTERN, parts=_ISO_PARTS_REPLACEMENT
        )
    )
    raw = F.col(text_col)
    iso_string = F.when(raw.rlike(_COMMON_ISO_PATTERN), raw).when(
        raw.rlike(_FULL_ISO_PATTERN), normalized
    )
    return to_utc_ntz(iso_string.try_cast("timestamp_ltz"))
