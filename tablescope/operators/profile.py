"""Column profiles of any DataFrame.

Each profile reads its input once: the per-column statistics are computed in one
aggregation (partial aggregation on every task, one small shuffle) and the single
result row is then unpivoted into one row per column.  Profiles that need per-value
work (value counts, distinct counts) unpivot the input into ``(column_name, value)``
pairs instead, so all columns share one scan and one shuffle, and partial
aggregation absorbs hot values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import as_column
from tablescope.functions.text import is_missing

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _unpivot_row(row: DataFrame, names: Sequence[str], parts: dict[str, list[Column]], types: dict[str, str]) -> DataFrame:
    """Turn a one-row frame of per-column results into one row per column.

    ``parts[field][i]`` is the result of ``field`` for column ``names[i]``.
    """
    structs = []
    for i, name in enumerate(names):
        fields = [F.lit(name).alias("column_name"), F.lit(i + 1).alias("position")]
        fields += [parts[field][i].cast(types[field]).alias(field) for field in parts]
        structs.append(F.struct(*fields))
    return row.select(F.inline(F.array(*structs)))


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Name, 1-based position, simple type name and declared nullability of each column."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column, in table order, the rows where it is NULL (or '' for strings)."""
    names = df.columns
    aggs = [F.count_if(is_missing(as_column(f.name), f.dataType)) for f in df.schema.fields]
    row = df.agg(*[a.alias(f"m{i}") for i, a in enumerate(aggs)])
    parts = {"missing": [F.col(f"m{i}") for i in range(len(names))]}
    out = _unpivot_row(row, names, parts, {"missing": "bigint"})
    return out.select("column_name", "missing")


def _stacked_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)`` rows, values as strings."""
    pairs = [F.struct(F.lit(c).alias("column_name"), as_column(c).cast("string").alias("value")) for c in columns]
    return df.select(F.inline(F.array(*pairs)))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per exact value of each column; NULL is a value of its own.

    Ordered by column name, count descending, then value ascending with NULL last.
    """
    counts = _stacked_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("column_name"), F.col("count").desc(), F.col("value").asc_nulls_last())


# A decimal number: optional sign, digits with at most one point before, among or after them, optional exponent.
# Anchored and with optional outer whitespace, so ordinary text fails at its first character.
NUMBER_PATTERN = "^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*$"


def _string_number(col: Column) -> Column:
    """The value as a double when, without outer whitespace, it is a decimal number.

    Only values that match are stripped and cast, so long free-text values cost
    one failed match each.
    """
    return F.when(col.rlike(NUMBER_PATTERN), F.regexp_replace(col, "^\\s+|\\s+$", "").try_cast("double"))


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _number(field: T.StructField) -> Column:
    """The column as a double; NULL where a string is no decimal number and for types without numbers."""
    col = as_column(field.name)
    if isinstance(field.dataType, T.StringType):
        return _string_number(col)
    return col.cast("double") if isinstance(field.dataType, _NUMERIC) else F.lit(None).cast("double")


def describe(df: DataFrame) -> DataFrame:
    """Per column: non-null count, mean, sample stddev, min and max, one typed row each.

    Strings contribute to mean and stddev only where they read as decimal numbers;
    their min and max compare by code point.  Numeric min and max compare as numbers.
    All columns share one aggregation without grouping, whose single row is unpivoted.  Each value's number
    is worked out once, below the aggregation.
    """
    numbers = {f.name: f"number {i}" for i, f in enumerate(df.schema.fields)}
    statistics = {
        "count": ("bigint", lambda f: F.count(as_column(f.name))),
        "mean": ("double", lambda f: F.avg(numbers[f.name])),
        "stddev": ("double", lambda f: F.stddev_samp(numbers[f.name])),
        "min_value": ("string", lambda f: F.min(as_column(f.name))),
        "max_value": ("string", lambda f: F.max(as_column(f.name))),
    }
    fields = df.schema.fields
    valued = df.select("*", *[_number(f).alias(numbers[f.name]) for f in fields])
    row = valued.agg(*[make(f).alias(f"{name}_{i}") for name, (_, make) in statistics.items() for i, f in enumerate(fields)])
    parts = {name: [F.col(f"{name}_{i}") for i in range(len(fields))] for name in statistics}
    out = _unpivot_row(row, df.columns, parts, {name: kind for name, (kind, _) in statistics.items()})
    return out.drop("position")


def column_report(df: DataFrame) -> DataFrame:
    """Per column: type, rows, non-null, missing, exact distinct values, min and max.

    One scan: values are unpivoted into ``(position, value)`` pairs and counted per pair (repeats collapse
    on every task before the shuffle), then the distinct values are summarised per column.
    """
    fields = df.schema.fields
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), as_column(f.name).cast("string").alias("key")) for i, f in enumerate(fields)])
    counts = df.select(F.inline(pairs)).groupBy("i", "key").agg(F.count(F.lit(1)).alias("n"))

    def of_type(*kinds) -> Column:
        return F.col("i").isin([i for i, f in enumerate(fields) if isinstance(f.dataType, kinds)])

    integral, numeric, text = of_type(*_INTEGRAL), of_type(*_NUMERIC), of_type(T.StringType)
    counts = counts.select(
        "i", "key", "n",
        F.when(integral, F.col("key").try_cast("bigint")).alias("whole"),
        F.when(numeric & ~integral, F.col("key").try_cast("double")).alias("fraction"),
        F.when(~numeric, F.col("key")).alias("other"),
        (F.col("key").isNull() | (text & (F.col("key") == F.lit("")))).alias("is_missing"),
    )

    def extreme(fn) -> Column:
        return F.coalesce(fn("other"), fn("whole").cast("string"), fn("fraction").cast("string"))

    out = counts.groupBy("i").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("key").isNotNull(), F.col("n")).otherwise(0)).alias("non_null"),
        F.sum(F.when(F.col("is_missing"), F.col("n")).otherwise(0)).alias("missing"),
        F.count("key").alias("distinct_values"),
        extreme(F.min).alias("min_value"),
        extreme(F.max).alias("max_value"),
    )
    names = F.array(*[F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type")) for f in fields])
    return out.select(
        F.get(names, F.col("i"))["name"].alias("column_name"), (F.col("i") + 1).alias("position"),
        F.get(names, F.col("i"))["type"].alias("data_type"),
        "row_count", "non_null", "missing", "distinct_values", "min_value", "max_value",
    ).orderBy("position")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in the given column order: a top-n, not a full sort."""
    return df.orderBy(*[as_column(c).asc_nulls_last() for c in order_by]).limit(n)
