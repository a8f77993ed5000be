"""Aggregate expressions with the report jobs' exact semantics.

Two order-dependent picks, "the expressway of the earliest report" and "the
lowest vehicle id among those with the highest average", are written as
``min``/``max`` over a single 64-bit key that packs two 32-bit integers so
that numeric order equals lexicographic order of the pair.  A long min/max
keeps the aggregation in ``HashAggregate`` with a fixed-width buffer and full
map-side partial aggregation; ``min_by`` over a struct would fall back to a
sort-based aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_INT_MIN = 2147483648  # -(Integer.MIN_VALUE)
_INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncated_avg(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded toward zero, as an int (SQL ``div``).

    Null for an empty group (``count`` 0) instead of a division error.
    """
    return F.when(_col(count) != 0,
                  F.call_function("div", _col(total), _col(count)).cast("int"))


def only_when(active: Column | None, value: Column | str) -> Column:
    """``value`` where ``active`` holds, else null; ``value`` if no condition.

    Aggregates over ``only_when`` columns ignore inactive rows, which lets
    one aggregation carry rows that must be counted elsewhere.
    """
    return _col(value) if active is None else F.when(active, _col(value))


def pack_min_key(hi: Column | str, lo: Column | str) -> Column:
    """64-bit key whose order is the lexicographic order of (hi, lo).

    The key is hi * 2^32 + (lo + 2^31), built as a shift and a bitwise OR
    (the low part lies in [0, 2^32)).  It fits a signed long for every pair
    of 32-bit integers, and unlike a sum of terms it cannot be re-associated
    by the optimizer into an intermediate that overflows.
    """
    return F.shiftleft(_col(hi).cast("long"), 32).bitwiseOR(
        _col(lo).cast("long") + F.lit(_INT_MIN))


def unpack_hi(key: Column | str) -> Column:
    return F.shiftright(_col(key), 32).cast("int")


def unpack_lo(key: Column | str) -> Column:
    return (F.pmod(_col(key), F.lit(_TWO_32)) - F.lit(_INT_MIN)).cast("int")


def first_by_time(time: Column | str = "time", xway: Column | str = "xway") -> Column:
    """Aggregate: packed key of the row with the smallest (time, xway).

    Unpack with :func:`unpack_hi` (the time) and :func:`unpack_lo` (the xway).
    """
    return F.min(pack_min_key(time, xway))


def pack_max_low_id(value: Column | str, vid: Column | str) -> Column:
    """Key whose maximum is the highest value, then the lowest id.

    value * 2^32 + (2^31 - 1 - vid), built as a shift and a bitwise OR; the
    low half is in [0, 2^32).
    """
    return F.shiftleft(_col(value).cast("long"), 32).bitwiseOR(
        F.lit(_INT_MAX) - _col(vid).cast("long"))


def unpack_low_id(key: Column | str) -> Column:
    return (F.lit(_INT_MAX) - F.pmod(_col(key), F.lit(_TWO_32))).cast("int")


def fastest_of(avg: Column | str = "avg_spd", vid: Column | str = "vid") -> Column:
    """Aggregate: packed key of the highest average, ties to the lowest vid.

    Unpack with :func:`unpack_hi` (the average) and :func:`unpack_low_id`.
    """
    return F.max(pack_max_low_id(avg, vid))


def id_list(vids: Column | str) -> Column:
    """Aggregate: ids as '[ a - b - c ]' in ascending numeric order.

    The ids are sorted as integers before they become strings, so 2 comes
    before 10.  One id gives '[ 6 ]'.
    """
    ordered = F.sort_array(F.collect_list(_col(vids)))
    return F.concat(F.lit("[ "), F.array_join(ordered.cast("array<string>"), " - "), F.lit(" ]"))
