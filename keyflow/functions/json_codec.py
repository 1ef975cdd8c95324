"""JSON messages: decoding check-ins, encoding activities, exporting rows.

Field names follow the message formats the upstream producers use:
``sfzhm`` (id number), ``xm`` (name), ``hdfssj`` (activity time),
``hddd`` (activity place), ``rzsj`` (check-in time) and ``lgbh`` (hotel code).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.times import format_utc

# Fields of a check-in message: id number, check-in time, hotel code.
CHECKIN_FIELDS = ("sfzhm", "rzsj", "lgbh")

# Fields of an activity (alert) message: place, event time, id number, name.
ACTIVITY_FIELDS = ("hddd", "hdfssj", "sfzhm", "xm")

_MARK = "_after"


def decode_object(text: Column | str, fields: tuple[str, ...]) -> Column:
    """Decode JSON object text into ``struct<fields..., valid>``.

    Fields are matched by exact, case-sensitive name; numbers and nested
    values come back as their JSON text, missing fields as null.  ``valid``
    is false -- and every field null -- when the text is null, empty,
    truncated, followed by anything but white space, or a JSON value other
    than an object.
    """
    text = F.col(text) if isinstance(text, str) else text
    # The object is parsed as an array's first element.  A second one holds a hash of the text, so that
    # nothing in the text can close the array or stand beside the object unnoticed.
    mark = F.xxhash64(text).cast("string")
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in (*fields, _MARK)]))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_MARK}":"'), mark, F.lit('"}]')), schema,
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    first = F.get(parsed, F.lit(0))
    valid = (F.size(parsed) == 2) & first.isNotNull() & (F.get(parsed, F.lit(1))[_MARK] == mark)
    return F.struct(*[F.when(valid, first[f]).alias(f) for f in fields],
                    F.coalesce(valid, F.lit(False)).alias("valid"))


def decode_strict(text: Column, fields: tuple[str, ...]) -> Column:
    """Like :func:`decode_object`, but raise on the first undecodable record."""
    decoded = decode_object(text, fields)
    return F.when(~decoded["valid"], F.raise_error(
        F.concat(F.lit("undecodable record: "), F.coalesce(text, F.lit("null"))))
    ).otherwise(decoded)


def activity_json(location: Column, event_time: Column, entity_id: Column,
                  name: Column | None = None) -> Column:
    """Compact activity message with keys in sorted order; null fields are left out."""
    fields = [location.alias("hddd"), event_time.alias("hdfssj"), entity_id.alias("sfzhm")]
    if name is not None:
        fields.append(name.alias("xm"))
    return F.to_json(F.struct(*fields))


def strings_message(df: DataFrame, timestamp_pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """One JSON object per row whose values are all strings; null columns are left out.

    Timestamps are written in UTC with ``timestamp_pattern``.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = format_utc(c, timestamp_pattern)
        else:
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return F.to_json(F.struct(*cols))
