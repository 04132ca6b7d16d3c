"""Column profiling and cleaning of a table, each in one pass over the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from carelens.functions.missing import is_missing


def missing_counts(df: DataFrame) -> DataFrame:
    """One row per column: column_name, position, missing, rows.

    All columns are counted by a single aggregation (partial per task), then
    turned into rows; null and NaN (in floating-point columns) are missing.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(f.name, f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)]
    stack = "stack({n}, {body}) AS (column_name, position, missing)".format(
        n=len(fields),
        body=", ".join(f"'{f.name}', {i + 1}, `_m{i}`" for i, f in enumerate(fields)))
    return (df.agg(*aggs)
            .select(F.expr(stack), F.col("_rows").alias("rows"))
            .select("column_name", F.col("position").cast("int"), "missing", "rows"))


def missing_profile(df: DataFrame) -> DataFrame:
    """Columns with gaps: missing count and percent (half-even, one decimal)."""
    return (missing_counts(df).where(F.col("missing") > 0)
            .select("column_name", "missing",
                    F.bround(F.try_divide(100.0 * F.col("missing"), F.col("rows")), 1)
                    .alias("percent"))
            .orderBy(F.col("percent").desc(), "column_name"))


def missing_summary(df: DataFrame) -> DataFrame:
    """Number of columns, columns with gaps, and rows, in one pass."""
    return (missing_counts(df)
            .agg(F.count(F.lit(1)).cast("int").alias("columns"),
                 F.count_if(F.col("missing") > 0).cast("int").alias("with_missing"),
                 F.max("rows").alias("rows")))


def sparse_columns(df: DataFrame, max_missing: float = 0.30) -> DataFrame:
    """Columns whose missing share is strictly above ``max_missing``."""
    return (missing_counts(df)
            .select("column_name", (F.col("missing") / F.col("rows")).alias("missing_share"))
            .where(F.col("missing_share") > F.lit(max_missing)))


def sparse_column_names(df: DataFrame, max_missing: float = 0.30) -> list[str]:
    """Names only; the list is as long as the schema, so it is brought back."""
    return [r.column_name for r in sparse_columns(df, max_missing).collect()]


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the columns with a numeric type."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def fill_missing(df: DataFrame, value: float = 0, subset: list[str] | None = None) -> DataFrame:
    """Fill null and NaN in numeric columns; text columns are left alone."""
    cols = subset if subset is not None else numeric_columns(df)
    return df.na.fill(value, subset=cols) if cols else df


def complete_case_count(df: DataFrame) -> DataFrame:
    """Rows, and rows with no missing value in any column, in one pass."""
    any_missing = F.lit(False)
    for f in df.schema.fields:
        any_missing = any_missing | is_missing(f.name, f.dataType)
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(~any_missing).alias("complete"))


def column_roles(df: DataFrame) -> list[tuple[str, int, str]]:
    """(column_name, position, role): categorical for text, numeric for numbers."""
    out = []
    for i, f in enumerate(df.schema.fields):
        if isinstance(f.dataType, StringType):
            role = "categorical"
        elif isinstance(f.dataType, NumericType):
            role = "numeric"
        else:
            role = "other"
        out.append((f.name, i + 1, role))
    return out


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """count, mean, sample standard deviation, min and max of one column."""
    return df.agg(F.count(column).alias("count"), F.avg(column).alias("mean"),
                  F.stddev_samp(column).alias("stddev"), F.min(column).alias("min"),
                  F.max(column).alias("max"))


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram over non-null values: bin, lower, upper, rows.

    The range comes from one aggregation; the binning is a second, partial
    aggregation keyed on the bin number.  The maximum falls in the last bin.
    """
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    lo, hi = values.agg(F.min("v"), F.max("v")).first()
    schema = "bin int, lower double, upper double, rows bigint"
    if lo is None:
        return df.sparkSession.createDataFrame([], schema)
    if hi == lo:
        return values.agg(F.lit(1).alias("bin"), F.lit(float(lo)).alias("lower"),
                          F.lit(float(hi)).alias("upper"), F.count(F.lit(1)).alias("rows"))
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    return (values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
            .select("bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    "rows"))


def value_counts(df: DataFrame, column: str, top: int | None = None) -> DataFrame:
    """Rows per value of ``column`` (null is a value), most frequent first.

    Counted by a partial aggregation, so a frequent value adds one row per
    task to the shuffle; with ``top`` only the first rows in that order are
    kept (ties by value, null last).
    """
    counts = (df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
              .orderBy(F.col("count").desc(), F.col(column).asc_nulls_last()))
    return counts.limit(top) if top is not None else counts
