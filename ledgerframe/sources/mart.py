"""Reading and writing the mart.

The mart is a bundle of seven DataFrames. It is read from Parquet (the stored form) or from headed
CSV load files, always under the declared schema and never inferred.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.sources.schemas import TABLES, TableSpec


@dataclass(frozen=True)
class Mart:
    customers: DataFrame | None = None
    branches: DataFrame | None = None
    bank_transactions: DataFrame | None = None
    loans: DataFrame | None = None
    credit_cards: DataFrame | None = None
    branch_performance: DataFrame | None = None
    risk_fraud_flags: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        df = getattr(self, name)
        if df is None:
            raise ValueError(f"mart table {name!r} was not loaded")
        return df

    def with_tables(self, **tables: DataFrame) -> "Mart":
        return replace(self, **tables)

    def items(self):
        for f in fields(self):
            df = getattr(self, f.name)
            if df is not None:
                yield f.name, df


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    Columns absent from the input are supplied as null (a later load step applies defaults).
    Casts are `try_cast`, so a value that cannot be represented becomes null and is then
    caught by the required-column rule rather than failing the job.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for c in spec.columns:
        if c.name in present:
            src = F.col(c.name)
            if dict(df.dtypes)[c.name] != c.dtype.simpleString():
                src = src.try_cast(c.dtype)
            cols.append(src.alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return df.select(*cols)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    spec = TABLES[name]
    df = spark.read.schema(spec.schema).parquet(table_path(source_dir, name))
    return df


def read_mart(spark: SparkSession, source_dir: str, tables=None) -> Mart:
    """Read the named tables (all seven by default) from `<source_dir>/<table>.parquet`."""
    names = list(tables) if tables is not None else list(TABLES)
    return Mart(**{n: read_table(spark, source_dir, n) for n in names})


def parse_text(text: Column, dtype: T.DataType) -> Column:
    """A CSV field as its declared type; null if it is empty or does not fit.

    Whole numbers may end in `.0`, as exports of nullable ones do, and booleans may be 0 or 1.
    """
    if isinstance(dtype, T.StringType):
        return F.nullif(text, F.lit(""))
    if isinstance(dtype, T.IntegralType):
        number = text.try_cast("decimal(38,6)")
        return F.when(number == F.floor(number), number).try_cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.when(text.isin("1", "1.0", "true"), True).when(text.isin("0", "0.0", "false"), False)
    if isinstance(dtype, T.DecimalType):  # digits beyond the scale would be rounded away, so such a value does not fit
        exact = text.try_cast(T.DecimalType(38, 10))
        return F.when(exact == exact.try_cast(dtype), exact).try_cast(dtype)
    return text.try_cast(dtype)


#: A line of whole fields, each quoted from end to end or free of quotes. If all lines are such, no field goes on in the next line.
WHOLE_FIELDS = r'\A(?=[\x00-\x20]*+[^\x00-\x20]|\z)FIELD(?:,FIELD)*+\r?\z'.replace("FIELD", r'(?:(?:"[^"\r]*+")++|[^",\r]*+)')


def read_csv_text(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A headed CSV load file, or folder of them, with every field as the text that stands there.

    Spark divides large files among tasks, unless some field holds a line break: then a file is read by one task.
    """
    path = os.path.join(source_dir, f"{name}.csv")
    line, ends = F.col("value"), F.col("value").endswith("\r")
    seen = spark.read.option("lineSep", "\n").text(path).agg(
        F.count("*").alias("n"), F.count_if(ends).alias("returns"), F.count_if(~line.rlike(WHOLE_FIELDS)).alias("open")).first()
    divided = seen["open"] == 0 and seen["returns"] in (0, seen["n"])
    return spark.read.option("header", True).option("multiLine", not divided).option("escape", '"').option("nullValue", "").csv(path)


def typed_text(text: DataFrame, name: str) -> DataFrame:
    """The text of a table's load file under its declared types; absent columns are null."""
    return text.select(*[(parse_text(F.col(c.name), c.dtype) if c.name in text.columns else F.lit(None).cast(c.dtype)).alias(c.name)
                         for c in TABLES[name].columns])


def read_mart_csv(spark: SparkSession, source_dir: str, tables=None) -> Mart:
    """Read `<source_dir>/<table>.csv` under the declared types; absent columns are null."""
    return Mart(**{name: typed_text(read_csv_text(spark, source_dir, name), name) for name in (tables if tables is not None else TABLES)})


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill missing required values that have a declared default."""
    cols = []
    for c in spec.columns:
        if c.default is not None:
            lit = F.lit(Decimal(str(c.default)) if isinstance(c.default, Decimal) else c.default)
            cols.append(F.coalesce(F.col(c.name), lit.cast(c.dtype)).alias(c.name))
        else:
            cols.append(F.col(c.name))
    return df.select(*cols)


def write_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a headed CSV report. Reports are small aggregates, so one file is the default."""
    out = df.repartition(1) if single_file else df  # only the write is one task, not the work before it
    out.write.mode("overwrite").option("header", True).csv(path)
