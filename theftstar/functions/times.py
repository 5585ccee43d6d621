"""Column expressions on times: run times, load windows and day keys.

Epoch arithmetic is done on integers and calendar work on ``timestamp_ntz``
values, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
# Scheduled load windows: five days wide, aligned to 2018-01-01 00:00 UTC.
WINDOW_ANCHOR = 1_514_764_800
WINDOW_SECONDS = 5 * DAY_SECONDS

# yyyy-MM-ddTHH:mm:ss, an optional fraction of 1-6 digits, then Z or an
# offset written +HH:MM, +HHMM, -HH:MM or -HHMM.
RUN_TIME_PATTERN = (r"\A(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.\d{1,6})?"
                    r"(?:(Z)|([+-])(\d{2}):?(\d{2}))\z")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_run_time(run_time) -> Column:
    """Epoch seconds of an ISO-8601 run time, fraction dropped; null if invalid.

    Digits must be ASCII, the date must exist and the clock must be within a
    day. The fraction is dropped, which rounds toward minus infinity because
    offsets are whole minutes.
    """
    text = _col(run_time)
    ok = text.rlike(RUN_TIME_PATTERN)

    def part(i):
        return F.regexp_extract(text, RUN_TIME_PATTERN, i)

    day = F.try_to_date(F.concat_ws("-", part(1), part(2), part(3)), "yyyy-MM-dd")
    hour, minute, second = (part(i).try_cast("int") for i in (4, 5, 6))
    zulu = part(7) == "Z"
    sign = F.when(part(8) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = F.when(zulu, F.lit(0)).otherwise(
        sign * (part(9).try_cast("long") * 3600 + part(10).try_cast("long") * 60))
    offset_ok = zulu | (part(10).try_cast("int") < 60)
    clock_ok = (hour < 24) & (minute < 60) & (second < 60) & offset_ok
    local = (F.unix_date(day).cast("long") * DAY_SECONDS + hour * 3600 + minute * 60 + second)
    return F.when(ok & day.isNotNull() & clock_ok, local - offset)


def load_window(run_epoch, days_back, time_delta) -> Column:
    """The window a run covers: [run - days_back, that + time_delta) in seconds."""
    start = _col(run_epoch) - _col(days_back).cast("long") * DAY_SECONDS
    end = start + _col(time_delta).cast("long") * DAY_SECONDS
    return F.struct(start.alias("loaded_from"), end.alias("loaded_until"))


def window_start(t, anchor: int = WINDOW_ANCHOR, width: int = WINDOW_SECONDS) -> Column:
    """Start of the scheduled window holding epoch second ``t`` (floor division)."""
    t = _col(t)
    return t - F.pmod(t - F.lit(anchor), F.lit(width))


def landed_window(landed_file) -> Column:
    """The window epoch named by a landed file path (``window=<epoch>``)."""
    return F.regexp_extract(_col(landed_file), r"window=(\d+)", 1).try_cast("long")


def utc_wall_clock(t) -> Column:
    """Epoch seconds as a ``timestamp_ntz`` holding the UTC wall clock."""
    return F.timestamp_add("SECOND", _col(t), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_wall_clock(t, zone: str) -> Column:
    """Epoch seconds as a ``timestamp_ntz`` holding the wall clock of ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(t))


def utc_date(t) -> Column:
    """The UTC calendar date of epoch second ``t``."""
    return F.date_from_unix_date(F.floor(_col(t) / DAY_SECONDS).cast("int"))


def day_key(d) -> Column:
    """A date (or timestamp_ntz) as the integer yyyymmdd."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def date_key_utc(t) -> Column:
    """Day key yyyymmdd of the UTC date of epoch second ``t``."""
    return day_key(utc_date(t))


def date_key_local(t, zone: str) -> Column:
    """Day key yyyymmdd of the date of epoch second ``t`` in ``zone``."""
    return day_key(F.to_date(local_wall_clock(t, zone)))


def event_month(t) -> Column:
    """'yyyy-MM' of the UTC date of epoch second ``t``; the partition column."""
    return F.date_format(utc_date(t), "yyyy-MM")
