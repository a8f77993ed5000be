"""Column expressions shared by the operators; all run inside the JVM."""

from laneflow.functions.aggregates import (
    fastest_of,
    first_by_time,
    id_list,
    truncated_avg,
)
from laneflow.functions.fields import FieldParser, int_field, line_fields
from laneflow.functions.time import BatchBuckets, EventTimeBuckets

__all__ = [
    "BatchBuckets",
    "EventTimeBuckets",
    "FieldParser",
    "fastest_of",
    "first_by_time",
    "id_list",
    "int_field",
    "line_fields",
    "truncated_avg",
]
