"""Staging: the business key, the stored form of the tracked columns, and the
fingerprint of the raw values.

The fingerprint is taken over the raw values, before upper-casing, so a
case-only edit still opens a new version (it just looks identical once stored).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histora.functions.fingerprint import row_hash, row_hash32, upper_full
from histora.spec import HASH_32, SchemaDrift, ScdSpec


def fingerprint(spec: ScdSpec, cols=None):
    cols = list(spec.key) + list(spec.tracked if cols is None else cols)
    if spec.hash_mode == HASH_32:
        return row_hash32(*cols).cast("string")
    return row_hash(*cols)


def normalize(df: DataFrame, key, upper_cols) -> DataFrame:
    """Keep the key and the given columns, upper-cased; no trim, filter or dedup."""
    key = [key] if isinstance(key, str) else list(key)
    return df.select(*key, *[upper_full(c).alias(c) for c in upper_cols])


def stage(df: DataFrame, spec: ScdSpec, keep=()) -> DataFrame:
    """Key, stored tracked values, ``row_hash`` (and the effective time in timestamp mode).

    Fingerprints of earlier tracked-column generations are kept as hidden
    ``_hash_<n>`` columns so open versions fingerprinted under them compare right.
    ``keep`` names further columns to carry along unchanged.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in list(spec.key) + list(spec.tracked):
        if c not in types:
            raise SchemaDrift(f"tracked column {c} is missing")
    for c in spec.upper:
        if not isinstance(types[c], T.StringType):
            raise SchemaDrift(f"column {c} is {types[c].simpleString()}, expected string")
    stored = [
        (upper_full(c) if c in spec.upper else F.col(c)).alias(c) for c in spec.tracked
    ]
    extra = []
    if spec.compare == "hash":
        extra.append(fingerprint(spec).alias("row_hash"))
        for i, cols in enumerate(spec.earlier_tracked):
            added = [c for c in spec.tracked if c not in cols]
            all_null = F.lit(True)
            for c in added:
                all_null = all_null & F.col(c).isNull()
            extra.append(F.when(all_null, fingerprint(spec, cols)).alias(f"_hash_{i}"))
    else:
        extra.append(fingerprint(spec).alias("row_hash"))
    if spec.effective_time:
        extra.append(F.col(spec.effective_time).alias("_effective"))
    return df.select(*spec.key, *stored, *extra, *keep)
