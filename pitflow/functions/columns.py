"""Column expressions: string cleaning, wall-clock time arithmetic, status rules, exact rounding.

Timestamps are naive wall-clock values (``timestamp_ntz``).  Every conversion here goes through
``timestampadd``/``timestampdiff`` against a naive epoch literal, so no session time zone is
involved and the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# The trip lifecycle, in order; position + 1 is a status's order, anything else is 0.
STATUS_SEQUENCE = ("LOADING", "HAULING", "DUMPING", "IDLE")
# Dump-site keywords checked in this order (case-blind substring); no match is UNKNOWN.
DUMP_TYPE_KEYWORDS = ("CRUSHER", "STOCKPILE")
ACCEPTED_MATERIALS = ("ORE", "WASTE")
# Day shift covers load hours 06 through 17.
DAY_SHIFT_FIRST_HOUR = 6
DAY_SHIFT_LAST_HOUR = 17
# A finished trip taking more than this many minutes from load to dump is anomalous.
CYCLE_ANOMALY_MINUTES = 120

_UNIT_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch() -> Column:
    """The naive epoch, 1970-01-01 00:00:00, as a ``timestamp_ntz`` literal."""
    return F.expr(EPOCH_NTZ)


def clean_string(col: Column | str, default: str | None = None) -> Column:
    """Trim spaces (tabs stay) and upper-case; an optional default replaces NULL only."""
    cleaned = F.upper(F.trim(_c(col)))
    return F.coalesce(cleaned, F.lit(default)) if default else cleaned


def surrogate_key(trip_id: Column | str, status: Column | str) -> Column:
    """Lower-case MD5 hex of ``trip_id || '-' || status``; NULL when either part is NULL."""
    return F.md5(F.concat(_c(trip_id).cast("string"), F.lit("-"), _c(status)))


def epoch_micros_to_ts(col: Column | str) -> Column:
    """Epoch microseconds read as wall-clock time; NULL stays NULL."""
    return F.timestamp_add("MICROSECOND", _c(col), epoch())


def epoch_millis_to_ts(col: Column | str) -> Column:
    """Epoch milliseconds read as wall-clock time; NULL stays NULL."""
    return F.timestamp_add("MILLISECOND", _c(col), epoch())


def ts_to_epoch_micros(col: Column | str) -> Column:
    """Wall-clock timestamp to epoch microseconds."""
    return F.timestamp_diff("MICROSECOND", epoch(), _c(col))


def ts_to_epoch_millis(col: Column | str) -> Column:
    """Wall-clock timestamp to epoch milliseconds, fractions dropped (floor)."""
    micros = ts_to_epoch_micros(col)
    return floor_div(micros, F.lit(1000))


def add_seconds(ts: Column | str, n: int) -> Column:
    return F.timestamp_add("SECOND", F.lit(n), _c(ts))


def floor_div(a: Column, b: Column) -> Column:
    """Integer floor division for a positive divisor, exact for |a| below 2**53."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def unit_index(ts: Column | str, unit: str) -> Column:
    """Number of whole ``unit`` boundaries between the epoch and ``ts`` (floor)."""
    return floor_div(ts_to_epoch_micros(ts), F.lit(_UNIT_MICROS[unit]))


def boundary_diff(unit: str, start: Column | str, end: Column | str) -> Column:
    """Unit boundaries crossed from ``start`` to ``end``: 10:00:59 -> 10:01:00 is one minute."""
    return unit_index(end, unit) - unit_index(start, unit)


def truncate_ts(ts: Column | str, unit: str) -> Column:
    """Wall-clock truncation to a whole unit, keeping ``timestamp_ntz``."""
    micros = unit_index(ts, unit) * F.lit(_UNIT_MICROS[unit])
    return epoch_micros_to_ts(micros)


def status_order(status: Column | str, sequence: tuple[str, ...] = STATUS_SEQUENCE) -> Column:
    """1..n for the exact statuses of ``sequence``, 0 for anything else including NULL."""
    s = _c(status)
    expr = None
    for i, name in enumerate(sequence, start=1):
        expr = F.when(s == name, F.lit(i)) if expr is None else expr.when(s == name, F.lit(i))
    return expr.otherwise(F.lit(0)).cast("int")


def event_time(status: Column | str, load_ts: Column | str, dump_ts: Column | str,
               fallback: Column | str) -> Column:
    """When a status change happened: LOADING at load, HAULING one second later, DUMPING at dump,
    IDLE one second after dump; the fallback (ingest time) when that is NULL or the status is other."""
    s, load, dump = _c(status), _c(load_ts), _c(dump_ts)
    rule = (F.when(s == "LOADING", load)
            .when(s == "HAULING", add_seconds(load, 1))
            .when(s == "DUMPING", dump)
            .when(s == "IDLE", add_seconds(dump, 1)))
    return F.coalesce(rule, _c(fallback))


def deleted_flag(col: Column | str) -> Column:
    """True only for the text 'true'; false otherwise, NULL included."""
    return _c(col).eqNullSafe(F.lit("true"))


def classify_contains(col: Column | str, labels: tuple[str, ...] = DUMP_TYPE_KEYWORDS,
                      default: str = "UNKNOWN") -> Column:
    """First label found as a case-blind substring, else the default (NULL input included)."""
    c = _c(col)
    expr = None
    for label in labels:
        cond = c.ilike(f"%{label}%")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def shift_of(ts: Column | str, first: int = DAY_SHIFT_FIRST_HOUR, last: int = DAY_SHIFT_LAST_HOUR) -> Column:
    """DAY when the hour lies in [first, last], otherwise NIGHT (NULL included)."""
    return F.when(F.hour(_c(ts)).between(first, last), F.lit("DAY")).otherwise(F.lit("NIGHT"))


def cycle_time(status: Column | str, start: Column | str, end: Column | str) -> Column:
    """Load-to-dump minute boundaries on IDLE rows having both times; otherwise NULL."""
    s, a, b = _c(status), _c(start), _c(end)
    return F.when((s == "IDLE") & a.isNotNull() & b.isNotNull(), boundary_diff("minute", a, b))


def cycle_anomaly(status: Column | str, start: Column | str, end: Column | str,
                  limit: int = CYCLE_ANOMALY_MINUTES) -> Column:
    """True only for IDLE rows whose cycle exceeds ``limit`` minutes; never NULL."""
    s = _c(status)
    return F.coalesce((s == "IDLE") & (boundary_diff("minute", start, end) > F.lit(limit)), F.lit(False))


def round_div(n: Column | str, d: Column | str) -> Column:
    """Integer ``n / d`` rounded half away from zero, exactly; NULL when ``d`` is 0 or NULL."""
    n, d = _c(n).cast("long"), _c(d).cast("long")
    an, ad = F.abs(n), F.abs(d)
    sign = F.signum(n).cast("long") * F.signum(d).cast("long")
    q = floor_div(F.lit(2) * an + ad, F.lit(2) * ad)
    return F.when(d != 0, sign * q)


def round_ratio(n: Column | str, d: Column | str, scale: int = 2) -> Column:
    """``n / d`` of two integers rounded half away from zero to ``scale`` decimals, computed exactly
    (no binary floating point before the final step); NULL when ``d`` is 0 or NULL."""
    m = 10 ** scale
    return (round_div(_c(n).cast("long") * F.lit(m), d).cast("double") / F.lit(float(m)))


def hundredths_mean(total: Column | str, count: Column | str) -> Column:
    """Mean ``total / count`` in whole hundredths, rounded half away from zero."""
    return round_div(_c(total).cast("long") * F.lit(100), count)


TRIP_BLOCK = 100_000


def trip_block(trip_id="trip_id", block: int = TRIP_BLOCK) -> Column:
    """Block of trip ids a trip belongs to, for partitioning tables keyed by trip; -1 without an id.
    Trip ids grow with time, so a batch touches only few, mostly recent blocks."""
    return F.coalesce(floor_div(F.col(trip_id), F.lit(block)), F.lit(-1)).cast("bigint")
