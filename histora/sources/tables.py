"""Declared schemas of the source tables and a strict reader.

A source is read as Parquet and checked against its declared schema before
anything else runs: a missing column or a column of another type is an
error, extra columns are dropped, and the declared column order is kept. The
check reads only the footer schema, so it costs nothing at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUPPLIER_EXTRACT = T.StructType(
    [
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("run_ts", T.TimestampNTZType()),
    ]
)

EMPLOYEE_EXTRACT = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("employee_first_name", T.StringType()),
        T.StructField("employee_last_name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("run_ts", T.TimestampNTZType()),
    ]
)

EMPLOYEE_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("employee_first_name", T.StringType()),
        T.StructField("employee_last_name", T.StringType()),
        T.StructField("department", T.StringType()),
    ]
)

EMPLOYEE_HISTORY = T.StructType(
    [
        T.StructField("employee_key", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("employee_first_name", T.StringType()),
        T.StructField("employee_last_name", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("current_flag", T.StringType()),
    ]
)

RECEIPTS = T.StructType(
    [
        T.StructField("receipt_id", T.LongType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("received_ts", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("amount", T.DecimalType(14, 2)),
        T.StructField("currency", T.StringType()),
    ]
)


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def conform(df: DataFrame, schema: T.StructType, what: str = "source") -> DataFrame:
    """Check ``df`` against ``schema`` and select the declared columns in order."""
    actual = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        found = actual.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found.dataType != field.dataType:
            problems.append(
                f"column {field.name} is {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[actual[f.name.lower()].name for f in schema.fields]).toDF(
        *schema.fieldNames()
    )


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet source and enforce its declared schema."""
    return conform(spark.read.parquet(path), schema, what=path)
