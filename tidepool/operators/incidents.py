"""Incident-table operators: cleaning, counts by category, a category's share per period.

Every aggregate here is a single ``groupBy`` whose partial (map-side) aggregation
collapses a hot category such as THEFT before the shuffle, so skewed categories
never pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import first_digits, parse_report_time

# The six columns the cleaning job keeps, in output order.
CLEAN_COLUMNS = ("ccn", "report_dat", "offense", "method", "end_date", "district")


def clean_records(df: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Keep ``columns`` and drop rows with a null in any of them (empty strings stay)."""
    return df.select(*columns).dropna(how="any", subset=list(columns))


def with_year(df: DataFrame, column: str = "report_dat", name: str = "year") -> DataFrame:
    """Add the report year: the first run of digits of ``column`` as text."""
    return df.withColumn(name, first_digits(column))


def standard_records(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct typed records with their report year, and the rows without a valid report time.

    Categories lose outer spaces and lower case; the second table is unchanged.
    """
    def category(name: str) -> Column:
        return F.translate(F.trim(name), ascii_lowercase, ascii_uppercase).alias(name)

    time = parse_report_time("report_dat")
    typed = df.where(time.isNotNull()).select(
        "ccn",
        time.alias("report_time"),
        F.year(time).alias("year"),
        *map(category, ("shift", "offense", "method")),
        *("block", "district", "ward", "psa"),
        parse_report_time("start_date").alias("start_time"),
        parse_report_time("end_date").alias("end_time"),
        *("latitude", "longitude"),
    )
    return typed.distinct(), df.where(time.isNull())


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per distinct key combination; null keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ranked_counts(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Counts per ``key`` numbered busiest first; equal counts by key, nulls last.

    The numbering window has no partition key, but it runs over the aggregated
    result (one row per distinct key), not over the input rows.
    """
    counts = count_by(df, key, name=name)
    order = Window.orderBy(F.col(name).desc(), F.col(key).asc_nulls_last())
    return counts.select(
        F.row_number().over(order).cast("int").alias("position"), key, name
    )


def share_by_period(
    df: DataFrame,
    period: Column | str,
    column: str = "method",
    value: str = "GUN",
) -> DataFrame:
    """Share of rows whose ``column`` equals ``value`` within each non-null period.

    One pass: a single aggregate counts all rows and the hits per period, so the
    table is scanned once and shuffled once. Rows whose ``column`` is null stay in
    the denominator; periods without a hit have no row.
    """
    period_col = F.col(period) if isinstance(period, str) else period
    hits = F.count_if(F.col(column) == F.lit(value))
    agg = (
        df.select(period_col.cast("string").alias("period"), F.col(column))
        .where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("rows"), hits.alias("hits"))
        .where(F.col("hits") > 0)
    )
    return agg.select(
        "period",
        F.lit(value).alias(column),
        (F.col("hits") / F.col("rows")).cast("double").alias("ratio"),
    )


def numbered(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Prepend a 1-based position in the given order (for small, aggregated results)."""
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias(name), *df.columns)


def corrected_cases(df: DataFrame, case: str = "ccn", value: str = "offense") -> DataFrame:
    """Every distinct version, with its ``copies``, of cases recorded with more than one ``value``.

    A missing value counts as one of its own. Repeats are merged before cases are compared.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    kinds = versions.groupBy(case).agg(
        F.min(value).alias("least"), F.max(value).alias("most"), F.max(F.col(value).isNull()).alias("missing")
    )
    corrected = kinds.where((F.col("least") < F.col("most")) | (F.col("missing") & F.col("least").isNotNull()))
    return versions.join(corrected, case, "left_semi")
