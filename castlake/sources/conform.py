"""Conform a drifted feed to its declared schema.

Landing files sometimes change shape: a number arrives as text, a column is
missing or a new one appears.  ``conform`` casts every declared column with
``try_cast`` (null when a value does not fit), adds missing columns as null,
and keeps what did not fit in ``_rescued_data`` (JSON of the original values
that failed to cast plus undeclared columns) so nothing is lost silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    present = {f.name: f.dataType for f in df.schema.fields}
    cols, rescued = [], []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        if present[f.name] == f.dataType:
            cols.append(F.col(f.name))
            continue
        cast = F.col(f.name).try_cast(f.dataType)
        if isinstance(present[f.name], T.FractionalType):  # a number that would lose its fraction doesn't fit
            cast = F.when(cast.cast(present[f.name]) == F.col(f.name), cast)
        cols.append(cast.alias(f.name))
        rescued.append(F.when(F.col(f.name).isNotNull() & cast.isNull(), F.col(f.name).cast("string")).alias(f.name))
    declared = {f.name for f in schema.fields}
    rescued += [F.col(c).cast("string").alias(c) for c in df.columns if c not in declared]
    if rescued:
        packed = F.to_json(F.struct(*rescued))
        rescued_col = F.when(packed != "{}", packed)
    else:
        rescued_col = F.lit(None).cast("string")
    return df.select(*cols, rescued_col.alias("_rescued_data"))
