"""Load the inputs with declared schemas.

Each loader checks the stored schema against the declared one before reading,
so a missing column or a wrong type fails at once instead of turning into
silent nulls, then reads with the declared schema so the scan only decodes
what the query needs (Catalyst prunes columns and pushes filters into it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from namelink import schema as S

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


class SchemaError(ValueError):
    """The stored data does not have the declared columns or types."""


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _csv_header(spark: SparkSession, path: str, options: dict) -> list[str]:
    """Column names in the header line of CSV files (no data is parsed)."""
    opts = {**options, "header": "true", "inferSchema": "false"}
    return spark.read.options(**opts).csv(path).columns


def _stored_schema(spark: SparkSession, path: str, fmt: str, options: dict) -> T.StructType | None:
    if fmt in ("parquet", "orc"):
        return spark.read.options(**options).format(fmt).load(path).schema
    if fmt == "table":
        return spark.table(path).schema
    return None


def _csv_read_schema(spark: SparkSession, path: str, declared: T.StructType,
                     options: dict) -> T.StructType:
    """CSV columns are matched by position, so the read schema follows the header
    order; every declared column must be in the header."""
    header = _csv_header(spark, path, options)
    missing = [f.name for f in declared.fields if f.name not in header]
    if missing:
        raise SchemaError(f"{path}: required columns {missing} are missing")
    types = {f.name: f.dataType for f in declared.fields}
    return T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in header])


def _check_json(spark: SparkSession, path: str, declared: T.StructType, options: dict) -> None:
    """JSON states no schema, so one pass over the files finds their columns.  A column that is
    null or absent in every record counts as missing."""
    have = spark.read.options(**options).json(path).columns
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise SchemaError(f"{path}: required columns {missing} are missing")


def _read(spark: SparkSession, path: str, fmt: str, read_schema: T.StructType,
          options: dict) -> DataFrame:
    if fmt == "table":
        return spark.table(path).select(*read_schema.fieldNames())
    reader = spark.read.options(**options).format(fmt)
    if fmt in ("csv", "json"):  # a value that is not of its column's type fails the job
        reader = reader.option("mode", options.get("mode", "FAILFAST"))
    if fmt == "csv":
        reader = reader.option("header", options.get("header", "true"))
    return reader.schema(read_schema).load(path)


def load_declared(spark: SparkSession, path: str, declared: T.StructType, fmt: str = "parquet",
                  numeric_cols: tuple[str, ...] = (), options: dict | None = None) -> DataFrame:
    """Read ``path`` with the declared schema.

    Columns in ``numeric_cols`` accept any stored numeric type and are cast to
    the declared type; a non-numeric one raises SchemaError.  Every other
    declared column must be stored with exactly the declared type.  CSV and JSON store
    no types; there, a value that can't be read as its declared type fails the job.
    """
    options = options or {}
    if fmt == "json":
        _check_json(spark, path, declared, options)
    stored = _stored_schema(spark, path, fmt, options)
    read_schema = _csv_read_schema(spark, path, declared, options) if fmt == "csv" else declared
    if stored is not None:
        have = {f.name: f.dataType for f in stored.fields}
        fields = []
        for field in declared.fields:
            if field.name not in have:
                raise SchemaError(f"{path}: required column {field.name} is missing")
            got = have[field.name]
            if field.name in numeric_cols:
                if not isinstance(got, _NUMERIC):
                    raise SchemaError(f"{path}: column {field.name} must be numeric, not "
                                      f"{got.simpleString()}")
                fields.append(T.StructField(field.name, got))
            elif got != field.dataType:
                raise SchemaError(f"{path}: column {field.name} is {got.simpleString()}, "
                                  f"expected {field.dataType.simpleString()}")
            else:
                fields.append(field)
        read_schema = T.StructType(fields)
    df = _read(spark, path, fmt, read_schema, options)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def load_policies(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The policy records to match (eight columns, repeats kept)."""
    return load_declared(spark, path, S.POLICIES, fmt, options=options)


def load_registry(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The company registry; Revenue and EmployeesTotal must be numeric."""
    return load_declared(spark, path, S.REGISTRY, fmt,
                         numeric_cols=("company_id", "Revenue", "EmployeesTotal"), options=options)


def load_registry_updates(spark: SparkSession, path: str, fmt: str = "parquet",
                          **options) -> DataFrame:
    """The vendor's delta deliveries, numbers still as text."""
    return load_declared(spark, path, S.REGISTRY_UPDATES, fmt, numeric_cols=("company_id",),
                         options=options)


def load_reviews(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Clerical reviews of candidate pairs."""
    return load_declared(spark, path, S.MATCH_REVIEWS, fmt,
                         numeric_cols=("review_id", "company_id"), options=options)


def policies_at(spark: SparkSession, folder: str) -> DataFrame:
    return load_policies(spark, table_path(folder, "policies"))


def registry_at(spark: SparkSession, folder: str) -> DataFrame:
    return load_registry(spark, table_path(folder, "registry"))


def registry_updates_at(spark: SparkSession, folder: str) -> DataFrame:
    return load_registry_updates(spark, table_path(folder, "registry_updates"))


def reviews_at(spark: SparkSession, folder: str) -> DataFrame:
    return load_reviews(spark, table_path(folder, "match_reviews"))
