"""Safe casts that return null for malformed values instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, trim, when
from pyspark.sql.types import DataType, FractionalType, StringType, StructField

from tripmetrics.schemas import DOUBLE, INT, LONG, TIMESTAMP_NTZ

# Valid string formats for each type. Spark's casts alone would also accept 'NaN', '12d' or '2024'.
_TYPE_PATTERNS = {
    TIMESTAMP_NTZ: r"(?!0000)\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?",
    INT: r"[+-]?\d+",
    LONG: r"[+-]?\d+",
    DOUBLE: r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?",
}


def parse_field(field: StructField, target_type: DataType) -> Column:
    """Cast a field to ``target_type``. Strings must fully match its format after trimming."""
    column = col(field.name)
    if field.dataType == target_type:
        return column
    if not isinstance(field.dataType, StringType):
        return column.try_cast(target_type)
    trimmed = trim(column)
    return when(
        trimmed.rlike(rf"\A{_TYPE_PATTERNS[target_type]}\z"),
        trimmed.try_cast(target_type),
    )


def identifier_to_string(field: StructField) -> Column:
    """Cast an identifier to string, avoiding the trailing '.0' of floating-point columns."""
    column = col(field.name)
    if isinstance(field.dataType, FractionalType):
        column = column.try_cast(LONG)
    return column.cast("string")
