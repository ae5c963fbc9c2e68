"""Named builds: every ready-made job keeps its tables under one name and goes on there.

A job's folder is named for what it builds, its source tables and its settings,
so other settings give other tables. The source files a build has seen are
listed next to it (path, length, time of change; the files' content is not read
for this). As long as those files are still as they were, the next call goes on
in the same folder and applies only the runs that came with new files. When one
of them has changed or is gone, the build starts again in a fresh folder.

One session at a time may run a job; others can read what it built.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histora.session import new_workspace, shared_root

FILE = ["path", "length", "modificationTime"]
_BUILT: dict = {}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def source_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per file of some tables; only the folders are listed."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths).select(*FILE)


def _digest(*parts) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:20]


def _folder(base: str, files: DataFrame) -> str:
    """The folder to go on in: the last one, or a new one if a file it has seen has changed."""
    spark = files.sparkSession
    try:
        seen = spark.read.parquet(f"{base}/sources")
        last = seen.agg(F.max("build")).first()[0]
    except AnalysisException:  # nothing was built under this name yet
        seen, last = files.withColumn("build", F.lit(0)).limit(0), 0
    current = seen.where(F.col("build") == last).select(*FILE)
    if current.join(files, FILE, "left_anti").limit(1).count():
        last, current = last + 1, current.limit(0)
    new = files.join(current, FILE, "left_anti")
    new.withColumn("build", F.lit(last)).coalesce(1).write.mode("append").parquet(f"{base}/sources")
    return f"{base}/build-{last}"


def built(
    spark: SparkSession, what: str, inputs: list[str], make: Callable[[str], object], fresh: bool = False, settings: object = None
):
    """Return what ``make(folder)`` built from the current files of ``inputs``.

    ``make`` must go on with what it finds in the folder. ``settings`` (an
    ``ScdSpec``, say) names everything besides the sources that the result depends on.
    """
    files = source_files(spark, inputs)
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*FILE))).first()
    key = (spark.sparkContext.applicationId, shared_root(spark), what, _digest(inputs, settings, *state))
    if fresh or key not in _BUILT:
        named = f"{shared_root(spark)}/histora/{what}-{_digest(inputs, settings)}"
        _BUILT[key] = make(new_workspace(spark, what) if fresh else _folder(named, files))
    return _BUILT[key]


def forget_builds() -> None:
    _BUILT.clear()
