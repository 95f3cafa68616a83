"""REST snapshot bodies exploded into typed state rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skywatch.functions.columns import strip_blank
from skywatch.schema import SNAPSHOT_FIELD_INDEX, STATE_FIELDS

_BODY = T.StructType([T.StructField("states", T.ArrayType(T.StringType()))])
_STATE = T.ArrayType(T.StringType())


def decode_snapshots(snapshots: DataFrame, missing_callsign: str | None = None,
                     carry: tuple[str, ...] = ("snapshot_id", "fetched_at")) -> DataFrame:
    """One typed row per listed aircraft state, fields picked by list position.

    Every list element is read as text and converted with ``try_cast``, so mixed
    JSON types, quoted numbers and short lists give nulls instead of errors, and an
    element that is no list gives a row of nulls.  NaN and infinities are null.  A
    null or non-JSON body, or ``states`` null or empty, gives no rows.  The
    callsign loses surrounding white space; when it is then empty or missing it
    becomes ``missing_callsign`` (null by default, ``''`` for training input).
    """
    body = F.from_json(F.col("payload"), _BODY)
    exploded = snapshots.select(*carry, F.posexplode(body.getField("states")).alias("state_index", "_e"))
    exploded = exploded.select(*carry, "state_index", F.from_json("_e", _STATE).alias("_s"))
    fields = []
    for name, dtype in STATE_FIELDS:
        raw = F.get(F.col("_s"), SNAPSHOT_FIELD_INDEX[name])
        if name == "callsign":
            value = F.nullif(strip_blank(raw), F.lit(""))
            if missing_callsign is not None:
                value = F.coalesce(value, F.lit(missing_callsign))
        elif isinstance(dtype, T.StringType):
            value = raw
        else:
            value = raw.try_cast(dtype)
            if isinstance(dtype, T.DoubleType):
                value = F.when(F.abs(value) < float("inf"), value)
        fields.append(value.alias(name))
    return exploded.select(*carry, F.col("state_index").cast("int").alias("state_index"), *fields)
