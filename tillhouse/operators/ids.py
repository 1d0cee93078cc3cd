"""Compact binary encoding of ids to reduce shuffle size, since the shuffle codec cannot compress hex strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    octet_length,
    substr,
    substring,
    unhex,
    when,
)

from tillhouse.operators.columns import column_named

ID_COLUMNS = ("order_id", "customer_id", "product_id", "seller_id")

# Column metadata key that distinguishes packed ids from ids that were already binary.
_PACKED = "packed_id"

# The first byte of a packed id tags the payload as decoded hex or raw text.
_DIGITS, _TEXT = b"\x00", b"\x01"


def pack_ids(rows: DataFrame) -> DataFrame:
    """Encode the string-typed `ID_COLUMNS` as binary, roughly halving the size of lowercase hex ids.

    The encoding is lossless and preserves equality and nulls, but not sort order.
    """
    string_id_cols = [
        name
        for name, data_type in rows.dtypes
        if name in ID_COLUMNS and data_type == "string"
    ]
    packed_cols = {
        name: _pack_id(col(name)).alias(name, metadata={_PACKED: True})
        for name in string_id_cols
    }
    return rows.select(
        *(packed_cols.get(name, column_named(name)) for name in rows.columns)
    )


def unpack_ids(rows: DataFrame) -> DataFrame:
    """Decode the columns encoded by `pack_ids` back to strings."""
    return rows.withColumns(
        {
            field.name: _unpack_id(col(field.name))
            for field in rows.schema
            if _PACKED in field.metadata
        }
    )


def _pack_id(string_id: Column) -> Column:
    is_hex = (octet_length(string_id) % 2 == 0) & string_id.rlike(r"^[0-9a-f]++\z")
    return when(is_hex, concat(lit(_DIGITS), unhex(string_id))).otherwise(
        concat(lit(_TEXT), string_id.cast("binary"))
    )


def _unpack_id(packed_id: Column) -> Column:
    payload = substr(packed_id, lit(2))
    return when(
        substring(packed_id, 1, 1) == lit(_DIGITS), lower(F.hex(payload))
    ).otherwise(payload.cast("string"))
