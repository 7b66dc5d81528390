"""Parsers for raw crawl lines: tab-separated link pairs and whitespace edge lists.

Both take a DataFrame of ``(line_no, line)`` (from ``line_table`` or a Parquet
table) and split it, in one pass of column expressions, into parsed rows and a
rejected side table of ``(line_no, line)`` that a job can write out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.iteration import materialize

# The six ASCII whitespace characters: space, tab, LF, VT, FF, CR.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
_BLANK = r"\A[ \t\n\x0B\f\r]*\z"
_DECIMAL_LONG = r"\A-?[0-9]+\z"


def line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder as ``(file, block, line_no, line)``.

    Log order is ``(file, block, line_no)``: the file, the start offset of the
    split that read the line, and a scan-time id that increases down each split.
    Computing it needs no global sort and no single-task pass.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(position, line)``: all text lines of a file or folder, numbered from 1 in file-name order.

    A line ends at a line feed, a carriage return, or a carriage return with a line feed.
    Ids rise by one inside each split, so a split's lines need only the number of
    lines before it, which a sum over one row per split gives.
    """
    lines = materialize(line_table(spark, path))
    splits = lines.groupBy("file", "block").agg(F.min("line_no").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.orderBy("file", "block")) - F.col("lines")
    starts = splits.select("file", "block", (before + 1 - F.col("first")).alias("shift"))
    return lines.join(starts, ["file", "block"]).select((F.col("line_no") + F.col("shift")).alias("position"), "line")


def _skipped(line: Column) -> Column:
    return line.rlike(_BLANK) | line.startswith("#")


def split_link_pairs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into ``(line_no, src, dst)`` string pairs and rejected lines.

    A link line is not blank, does not start with '#', and has a non-empty second
    tab field; ids are the exact text of the first two tab fields. Blank and '#'
    lines are dropped silently; every other line is rejected.
    """
    line = F.col("line")
    has_tab = F.instr(line, "\t") > 0
    src = F.substring_index(line, "\t", 1)
    after_first = F.expr("substring(line, instr(line, '\t') + 1)")
    dst = F.substring_index(after_first, "\t", 1)
    staged = lines.select(
        "line_no",
        "line",
        _skipped(line).alias("skip"),
        (has_tab & (F.length(dst) > 0)).alias("ok"),
        src.alias("src"),
        dst.alias("dst"),
    )
    good = staged.where(~F.col("skip") & F.col("ok")).select("line_no", "src", "dst")
    bad = staged.where(~F.col("skip") & ~F.col("ok")).select("line_no", "line")
    return good, bad


def split_edge_list(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into ``(line_no, src, dst)`` 64-bit ids and rejected lines.

    Fields are separated by runs of ASCII whitespace; the first two must be
    decimal integers in signed 64-bit range, later fields are ignored.
    """
    line = F.col("line")
    fields = F.split(line, WHITESPACE_RUN)
    a = F.get(fields, 0)
    b = F.get(fields, 1)

    def as_long(f: Column) -> Column:
        return F.when(f.rlike(_DECIMAL_LONG), f.try_cast("long"))

    staged = lines.select(
        "line_no",
        "line",
        _skipped(line).alias("skip"),
        as_long(a).alias("src"),
        as_long(b).alias("dst"),
    )
    ok = F.col("src").isNotNull() & F.col("dst").isNotNull()
    good = staged.where(~F.col("skip") & ok).select("line_no", "src", "dst")
    bad = staged.where(~F.col("skip") & ~ok).select("line_no", "line")
    return good, bad


def write_rejected(rejected: DataFrame, path: str) -> None:
    """Write rejected ``(line_no, line)`` rows as Parquet; fails if ``path`` exists."""
    rejected.write.mode("errorifexists").parquet(path)
