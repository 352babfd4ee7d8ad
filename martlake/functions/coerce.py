"""Lenient typing of JSON leaves.

Feeds send the same field as a number, a float (``2.0``) or quoted text
(``"2"``).  A JSON leaf is first decoded as its raw text, which Spark's JSON
reader does for any token when the target type is a string; these functions
then read that text as the column's type, giving NULL when it cannot be read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIRE_TIME = "yyyy-MM-dd HH:mm:ss"


def read_as(text: Column, data_type: T.DataType) -> Column:
    """Read JSON leaf text as ``data_type``; unreadable text gives NULL."""
    if isinstance(data_type, T.StringType):
        return text
    return text.try_cast(data_type)


def flag_text_to_bool(text: Column) -> Column:
    """``true``/``1`` is true and ``false``/``0`` false, ignoring case and spaces; else NULL."""
    t = F.lower(F.trim(text))
    return F.when(t.isin("true", "1"), F.lit(True)).when(t.isin("false", "0"), F.lit(False))


def wire_time_to_ts(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; unreadable text gives NULL."""
    return F.try_to_timestamp(text, F.lit(WIRE_TIME))


def iso_to_wire_time(text: Column) -> Column:
    """Cut an ISO-8601 time to whole seconds, discarding (not applying) fraction and offset."""
    cut = F.replace(F.substring(text, 1, 19), F.lit("T"), F.lit(" "))
    return F.date_format(wire_time_to_ts(cut), WIRE_TIME)


def epoch_micros_to_wire_time(text: Column) -> Column:
    """Epoch microseconds to the UTC whole second at or before it, as wire text."""
    return F.date_format(F.timestamp_micros(text.try_cast("long")), WIRE_TIME)


def epoch_nanos_to_wire_time(text: Column) -> Column:
    """Epoch nanoseconds (a number or quoted digits) to the UTC whole second at or before it.

    Integer arithmetic keeps 19-digit values exact and cannot overflow;
    instants before 1970 go to the second at or before them.
    """
    nanos = text.try_cast("long")
    part = nanos % 1000
    micros = ((nanos - part).cast("decimal(20,0)") / F.lit(1000)).cast("long") - F.when(part < 0, 1).otherwise(0)
    return F.date_format(F.timestamp_micros(micros), WIRE_TIME)
