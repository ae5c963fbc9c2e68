"""Continuing a history imported from an older system with weekly extracts.

The imported rows carry no fingerprints, so versions are compared by their
tracked values: the run's upper-cased values against the open version's
upper-cased values, NULL-safely. Exact copies of imported rows count once; a
version is open when its end is NULL, whatever its flag, and the flag is
recomputed from the end. A key with two distinct open versions stops the job
before anything is written. New surrogate keys continue after the largest
imported key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histora.functions.numbering import max_key
from histora.functions.timestamps import flag_from_end
from histora.plans.store import HistoryStore
from histora.spec import ScdSpec


class AmbiguousOpenVersion(RuntimeError):
    """An imported key has more than one open version."""


def seed_from_import(spark: SparkSession, store: HistoryStore, imported: DataFrame) -> HistoryStore:
    """Write the imported history as the store's starting point."""
    spec = store.spec
    if store.log():
        return store
    sk = spec.surrogate_key
    top = max_key(imported, sk)
    rows = imported.distinct()
    several = (
        rows.where(F.col("valid_to").isNull())
        .groupBy(*spec.key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .limit(1)
        .collect()
    )
    if several:
        raise AmbiguousOpenVersion(f"key {tuple(several[0])[:-1]} has {several[0]['n']} open versions")
    schema = store.schema()
    filled = rows.select(
        *[
            (F.col(c) if c in rows.columns else F.lit(None)).cast(schema[c].dataType).alias(c)
            for c in schema.fieldNames()
            if c != spec.current_flag
        ],
        flag_from_end("valid_to").alias(spec.current_flag),
    )
    store.seed(filled.where(F.col("valid_to").isNotNull()), filled.where(F.col("valid_to").isNull()), top)
    return store


def imported_types(imported: DataFrame, spec: ScdSpec) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in imported.schema.fields if f.name in set(spec.key) | set(spec.tracked)}
