"""Surrogate keys: MD5 over fields cast to text and joined by '-'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

# Text that stands in for a NULL field, so (a, NULL) and (a, '') hash apart.
NULL_KEY_MARKER = "_dbt_utils_surrogate_key_null_"


def _as_text(col: Column, data_type=None) -> Column:
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def surrogate_key(*fields: Column | str, types: dict | None = None, treat_nulls_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-'.

    A NULL field enters as ``NULL_KEY_MARKER`` (or as '' when
    ``treat_nulls_as_empty``). Timestamps print as ``yyyy-MM-dd HH:mm:ss``;
    pass their types in ``types`` (name -> DataType) when fields are given by name.
    The '-' separator is ambiguous by design: ('a-b', 'c') and ('a', 'b-c') collide.
    """
    if not fields:
        raise ValueError("surrogate_key needs at least one field")
    types = types or {}
    marker = F.lit("" if treat_nulls_as_empty else NULL_KEY_MARKER)
    parts = []
    for field in fields:
        col = F.col(field) if isinstance(field, str) else field
        dtype = types.get(field) if isinstance(field, str) else None
        parts.append(F.coalesce(_as_text(col, dtype), marker))
    return F.md5(F.concat_ws("-", *parts))
