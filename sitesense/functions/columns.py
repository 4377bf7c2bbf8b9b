"""Column expressions of the feature pipeline.

Every function takes and returns ``Column`` objects built from Spark's
native functions, so they run inside whole-stage code generation and never
cross into Python. None of them depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitesense.functions.vocab import UNKNOWN

ColumnOrName = Column | str

EARTH_RADIUS_KM = 6371.0
# Limits of the neighbour guards, in seconds.
MAX_BACKWARD_GAP = 900
MAX_FORWARD_GAP = 960
MAX_FIX_AGE = 180
MAX_ACTIVITY_GAP = 900
# The fix delay is clamped to +-32000 s; values beyond either side become -32000.
DELAY_LIMIT = 32000
DELAY_FILL = -32000
# Magnetometer readings with an absolute value at or above this are sentinels.
MAGNET_LIMIT = 100000.0

# Label values that mean "indoor" (class 0); everything else is outdoor (1).
INDOOR_LABELS = ("METRO", "INDOOR", "i")

# Labelled times: 'yyyy-MM-dd HH:mm:ss' with a space or T, an optional fraction
# of 1 to 9 digits, surrounding white space allowed.
LABEL_TIME_PATTERN = (r"^\s*(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)"
                      r"(\.\d{1,9})?\s*$")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_seconds(c: ColumnOrName) -> Column:
    """Epoch milliseconds to epoch seconds, rounded half up; NULL stays NULL."""
    return F.round(_col(c) / F.lit(1000.0)).cast("long")


def parse_label_time(c: ColumnOrName, zone: str = "UTC") -> Column:
    """Parse labelled time text in the given zone; anything that is not a real
    calendar time of the documented form becomes NULL."""
    text = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(text, LABEL_TIME_PATTERN, i)

    # Keep microseconds: the fraction is cut to six digits, never rounded,
    # so 59.9999999 s cannot spill into the next minute.
    digits = F.substring(F.concat(F.substring(part(7), 2, 9), F.lit("000000")), 1, 6)
    seconds = F.concat(part(6), F.lit("."), digits).try_cast("decimal(8,6)")
    parsed = F.try_make_timestamp(
        part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"),
        part(4).try_cast("int"), part(5).try_cast("int"), seconds, F.lit(zone))
    return F.when(text.rlike(LABEL_TIME_PATTERN), parsed)


def timestamp_to_seconds(c: ColumnOrName) -> Column:
    """Epoch seconds of a timestamp, fraction dropped."""
    return F.unix_seconds(_col(c))


def utc_wall_clock(seconds: ColumnOrName) -> Column:
    """Epoch seconds as a zone-less UTC wall-clock timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _col(seconds), epoch)


def local_wall_clock(seconds: ColumnOrName, zone: str = "Europe/Berlin") -> Column:
    """Epoch seconds as zone-less wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(seconds))


def weekday(seconds: ColumnOrName) -> Column:
    """Day of the week of the UTC date, 0 = Sunday to 6 = Saturday."""
    return (F.dayofweek(utc_wall_clock(seconds)) - 1).cast("int")


def weekend_flag(seconds: ColumnOrName) -> Column:
    """1 on Saturday or Sunday (UTC), 0 otherwise, NULL for a NULL time."""
    return weekday(seconds).isin(0, 6).cast("int")


def local_hour(seconds: ColumnOrName, zone: str = "Europe/Berlin") -> Column:
    """Hour of day (0-23) in ``zone``; follows that zone's daylight saving."""
    return F.hour(local_wall_clock(seconds, zone)).cast("int")


def time_of_day(seconds: ColumnOrName, zone: str = "Europe/Berlin",
                null_value: str | None = None) -> Column:
    """MORNING for local hours 6-11, AFTERNOON for 12-17, NIGHT otherwise.
    A NULL time gives ``null_value``."""
    hour = local_hour(seconds, zone)
    return (F.when(hour.isNull(), F.lit(null_value))
            .when(hour.between(6, 11), F.lit("MORNING"))
            .when(hour.between(12, 17), F.lit("AFTERNOON"))
            .otherwise(F.lit("NIGHT")))


def gps_delay(stime_sec: ColumnOrName, ltime_sec: ColumnOrName,
              limit: int = DELAY_LIMIT, fill: int = DELAY_FILL) -> Column:
    """Seconds between a measurement and its fix; beyond +-limit on either
    side the value is replaced by ``fill``."""
    delay = _col(stime_sec) - _col(ltime_sec)
    return F.when(F.abs(delay) > limit, F.lit(fill).cast("long")).otherwise(delay)


def haversine_metres(lat_a: ColumnOrName, lon_a: ColumnOrName,
                     lat_b: ColumnOrName, lon_b: ColumnOrName,
                     radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in whole metres: kilometres rounded to three
    decimals, times 1000, truncated. NULL if any input is NULL."""
    la, lb = F.radians(_col(lat_a)), F.radians(_col(lat_b))
    half_dlat = F.radians(_col(lat_b) - _col(lat_a)) / 2
    half_dlon = F.radians(_col(lon_b) - _col(lon_a)) / 2
    a = (F.sin(half_dlat) * F.sin(half_dlat)
         + F.cos(la) * F.cos(lb) * F.sin(half_dlon) * F.sin(half_dlon))
    # Rounding can push a just above 1, where asin is undefined.
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    km = F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))
    return F.floor(F.round(km, 3) * 1000).cast("int")


def dbm_to_milliwatts(c: ColumnOrName) -> Column:
    """Signal level in dBm to milliwatts, 10^(dBm/10); NULL stays NULL."""
    return F.pow(F.lit(10.0), _col(c) / F.lit(10.0))


def valid_position(lat: ColumnOrName = "LAT", lon: ColumnOrName = "LON") -> Column:
    """True for a latitude in [-90, 90] and longitude in [-180, 180]; NULL
    and NaN fail (the predicate is false or NULL)."""
    return _col(lat).between(-90.0, 90.0) & _col(lon).between(-180.0, 180.0)


def null_outlier(c: ColumnOrName, limit: float = MAGNET_LIMIT) -> Column:
    """Keep a value whose absolute value is below ``limit``, else NULL."""
    return F.when(F.abs(_col(c)) < limit, _col(c))


def binary_label(c: ColumnOrName, indoor: Iterable[str] = INDOOR_LABELS,
                 values: tuple = (0, 1)) -> Column:
    """``values[0]`` (default 0) for an indoor label, ``values[1]`` (default
    1) for anything else, NULL included. ``values=("i", "o")`` gives the
    letter coding instead of the integer class."""
    out = F.when(_col(c).isin(*indoor), F.lit(values[0])).otherwise(F.lit(values[1]))
    return out.cast("int") if values == (0, 1) else out


def restrict_category(c: ColumnOrName, vocabulary: Iterable[str],
                      fallback: str = UNKNOWN) -> Column:
    """The value if it is in ``vocabulary`` (exact match), else ``fallback``;
    NULL becomes ``fallback`` too."""
    values = list(vocabulary)
    return F.when(_col(c).isin(*values), _col(c)).otherwise(F.lit(fallback))


def hash_unit(key: ColumnOrName, seed: int | str, salt: str) -> Column:
    """A reproducible number in [0, 1) from a row key, a seed and a salt.

    It is the first 32 bits of md5('salt:seed:key') over 2^32, so the same key
    always gets the same number whatever the partitioning, and exact copies of
    a row share it. Different salts decorrelate sampling and splitting."""
    text = F.concat_ws(":", F.lit(salt), F.lit(str(seed)), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
