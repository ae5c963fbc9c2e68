"""Fitting a missed run into the middle of a history that later runs have extended.

The late run T falls between two runs the history has: the state before it is the versions
valid at T, the state after it those valid at the next run N. Only versions that
touch [T, N] can change, so the rest of the history is neither joined nor moved. Per key:

==============  ===========  ==============================================================
before T        in the run?  outcome
==============  ===========  ==============================================================
any             same values  nothing: the version goes on as it was
a version       no, or other it ends at T
none or other   yes          a new version starts at T; it ends at N, or takes the place of
                             the version that starts at N with the same values
==============  ===========  ==============================================================

A version that went on through N but now ends at T comes back at N as a new one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histora.functions.fingerprint import version_id
from histora.functions.numbering import dense_number
from histora.functions.timestamps import flag_from_end, ts_lit
from histora.spec import ScdSpec


def fit_late_run(
    history: DataFrame, staged: DataFrame, spec: ScdSpec, run_ts: dt.datetime, next_run: dt.datetime | None, largest_key: int
) -> tuple[DataFrame, DataFrame]:
    """The corrected history, and the retired keys with their replacements.

    ``staged`` is the late full extract (see ``stage``), ``next_run`` the first run after it that
    the history has. Versions keep their surrogate key wherever key and start stay; new ones are numbered
    on from ``largest_key`` by start and business key. Retired keys are never given again.
    """
    key, sk, flag = list(spec.key), spec.surrogate_key, spec.current_flag
    late = ts_lit(run_ts)
    following = ts_lit(next_run) if next_run is not None else F.lit(None).cast("timestamp_ntz")
    after = F.col("valid_from") == following  # versions that start at the next run
    before = (F.col("valid_from") < late) & (F.col("valid_to").isNull() | (F.col("valid_to") > late))
    touched = F.coalesce(after | before, F.lit(False))
    values = [c for c in history.columns if c not in key]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key, F.struct(*[F.col(c) for c in df.columns if c not in key]).alias(name))

    joined = side(history.where(before), "old").join(side(history.where(after), "new"), key, "full")
    joined = joined.join(side(staged.select(*key, *spec.tracked, "row_hash"), "run"), key, "full")
    old, new, run = F.col("old"), F.col("new"), F.col("run")
    unchanged = F.coalesce(old["row_hash"] == run["row_hash"], F.lit(False)) | (old.isNull() & run.isNull())
    merged = F.coalesce(new["row_hash"] == run["row_hash"], F.lit(False)) & ~unchanged
    # The old version goes on at the next run, which therefore starts it anew.
    resumes = ~unchanged & old.isNotNull() & following.isNotNull() & (old["valid_to"].isNull() | (old["valid_to"] > following))

    def version(source, start, end, surrogate):
        made = {
            "row_hash": source["row_hash"], "scd_id": version_id(key, start), "updated_at": start,
            "valid_from": start, "valid_to": end, sk: surrogate, **{c: source[c] for c in spec.tracked},
        }
        if flag:
            made[flag] = flag_from_end(end)
        return F.struct(*[made[c].cast(history.schema[c].dataType).alias(c) for c in values])

    def cut(source, end):
        made = {c: source[c] for c in values} | {"valid_to": end}
        if flag:
            made[flag] = flag_from_end(end)
        return F.struct(*[made[c].cast(history.schema[c].dataType).alias(c) for c in values])

    none = F.lit(None).cast("long")
    rows = F.array(
        F.when(old.isNotNull(), F.when(unchanged, old).otherwise(cut(old, late))),
        F.when(run.isNotNull() & ~unchanged, version(run, late, F.when(merged, new["valid_to"]).otherwise(following), none)),
        F.when(resumes, version(old, following, old["valid_to"], none)),
        F.when(new.isNotNull() & ~merged, new),
    )
    fitted = joined.select(*key, F.when(merged, new[sk]).alias("_retired"), F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("version"))
    fitted = fitted.select(*key, "version.*", F.when((F.col("version.valid_from") == late), F.col("_retired")).alias("_retired"))
    numbered = dense_number(fitted, ["valid_from", *key], "_number", after=largest_key, where=F.col(sk).isNull())
    numbered = numbered.withColumn(sk, F.coalesce(F.col(sk), F.col("_number")))
    corrected = history.where(~touched).unionByName(numbered.select(*history.columns))
    retired = numbered.where(F.col("_retired").isNotNull()).select(F.col("_retired").alias(sk), F.col(sk).alias("replaced_by"))
    return corrected, retired
