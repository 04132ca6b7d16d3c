"""Loading delivered CSV files that arrive as a table of text lines.

Each row is one line of one file (``file_name``, ``line_no``, ``line``).  The
layout may differ from file to file, so every file's own header says where
the wanted columns stand: names match whatever their case and order, and
with spaces for underscores.  The year of a record stands only in the name
of its file.

A file whose header is absent, or lacks or repeats a wanted column, is
rejected whole and reported with the reason.  A line that does not fit its
header or the declared types goes to quarantine with the reason.  Good and
quarantined lines are written in one pass, as partitions of one table.

``number_lines`` makes such a table from CSV files in a folder.  Files whose
headers name their columns in other words are read by position, with the
names that each year's columns have.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.operators.joins import join_counted, materialize
from carelens.sources.schemas import STUDY_YEARS
from carelens.store import write_and_read, write_run

# One field after its comma: quoted, with doubled quotes inside, or plain.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'

# Texts that are numbers; a cast alone would also take forms such as "12d".
WHOLE = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL = r"(?i)^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan)\s*$"


def number_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files below ``folder`` with their numbers: ``file_name``, ``line_no``, ``line``.

    Spark reads a large file in blocks.  Lines are numbered within their block
    and start from the count of the blocks before it, so no task sees a whole
    file.  Blank lines count too.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(folder)
             .select("_metadata.file_path", "_metadata.file_name",
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("order"), F.col("value").alias("line")))
    file = Window.partitionBy("file_path").orderBy("block")
    starts, blocks = materialize(
        lines.groupBy("file_path", "block").agg(F.count("*").alias("lines"))
        .select("file_path", "block", F.coalesce(F.sum("lines").over(
            file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("file_path", "block").orderBy("order"))
    return (join_counted(lines.withColumn("within", within), starts, blocks, ["file_path", "block"])
            .select("file_name", (F.col("before") + F.col("within")).alias("line_no"), "line"))


def split_fields(line: Column) -> Column:
    """The fields of a CSV line as they stand there, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))


def field_text(field: Column) -> Column:
    """A field without its quotes; null when empty."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def file_layouts(lines: DataFrame, names: Sequence[str],
                 by_position: Mapping[int, Sequence[str]] | None = None) -> DataFrame:
    """Per file: its width, where each named column stands, and why it is rejected, if it is.

    ``by_position`` gives the names of each year's columns in order, to be
    taken in place of those in the header.
    """
    wanted = F.array(*(F.lit(n) for n in names))
    listed = lambda found: F.array_join(found, ", ")
    headers = lines.groupBy("file_name", "year").agg(
        F.min(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"))
    own = F.transform(split_fields(F.col("header")), lambda f: F.coalesce(
        F.translate(F.lower(field_text(f)), " ", "_"), F.lit("")))
    given = F.lit(None).cast("array<string>") if by_position is None else own
    for year, columns in (by_position or {}).items():
        given = F.when(F.col("year") == year, F.array(*map(F.lit, columns))).otherwise(given)
    found = headers.withColumn("own", own).withColumn("found", F.coalesce(given, "own"))
    checked = found.select(
        "file_name", "year", "header", F.size("own").alias("width"), F.size("found").alias("named"),
        F.transform(wanted, lambda n: F.array_position("found", n).cast("int")).alias("positions"),
        F.array_except(wanted, "found").alias("missing"),
        F.filter(wanted, lambda n: F.size(F.filter("found", lambda f: f == n)) > 1)
        .alias("repeated"))
    reason = (F.when(~F.col("year").isin(*STUDY_YEARS), "year outside the study years")
              .when(F.col("header").isNull(), "no header")
              .when(F.col("width") != F.col("named"), F.concat(
                  F.lit("has "), F.col("width").cast("string"), F.lit(" columns instead of "),
                  F.col("named").cast("string")))
              .when(F.size("missing") > 0, F.concat(F.lit("lacks "), listed("missing")))
              .when(F.size("repeated") > 0, F.concat(F.lit("repeats "), listed("repeated"))))
    return checked.select("file_name", "width", "positions", reason.alias("reason"))


def _typed(name: str, kind: str) -> Column:
    """The text of a column as its type; null when it does not fit."""
    text = F.col(f"text_{name}")
    if kind == "string":
        return text
    return F.when(text.rlike(DECIMAL if kind == "double" else WHOLE), text.try_cast(kind))


def parse_lines(lines: DataFrame, fields: Sequence[tuple[str, str]],
                filled: Sequence[str]) -> DataFrame:
    """Typed columns of lines joined with their file's layout, and a reason where one is bad."""
    split = lines.withColumn("fields", split_fields(F.col("line")))
    texts = split.select(
        "file_name", "line_no", "year", "line",
        (F.size("fields") == F.col("width")).alias("complete"),
        *(field_text(F.get("fields", F.col("positions")[i] - 1)).alias(f"text_{name}")
          for i, (name, _) in enumerate(fields)))
    reason = F.coalesce(
        F.when(~F.col("complete"), "number of fields differs from the header"),
        *(F.when(F.col(f"text_{name}").isNull(), f"{name} is empty") for name in filled),
        *(F.when(F.col(f"text_{name}").isNotNull() & _typed(name, kind).isNull(),
                 f"{name} is no {kind}") for name, kind in fields if kind != "string"))
    return texts.select("file_name", "line_no", "year",
                        *(_typed(name, kind).alias(name) for name, kind in fields),
                        "line", reason.alias("reason"))


def load_files(lines: DataFrame, kind: str, fields: Sequence[tuple[str, str]],
               filled: Sequence[str], target: str, rejected: str,
               by_position: Mapping[int, Sequence[str]] | None = None) -> DataFrame:
    """Load the files named ``<kind>_<year>_...``: their good lines with typed columns.

    ``filled`` names the columns that must not be empty.  The table below
    ``target`` also holds the quarantined lines, with the line and a reason;
    the one below ``rejected`` lists every rejected file with its reason.
    """
    year = F.regexp_extract("file_name", rf"^{kind}_([0-9]{{4}})_", 1).try_cast("int")
    lines = lines.withColumn("year", year).where(F.col("year").isNotNull())
    layouts, files = materialize(file_layouts(lines, [name for name, _ in fields], by_position))
    write_run(layouts.where(F.col("reason").isNotNull()).select("file_name", "reason"), rejected)
    accepted = layouts.where(F.col("reason").isNull()).drop("reason")
    records = join_counted(lines.where(F.col("line_no") > 1), accepted, files, ["file_name"])
    parsed = parse_lines(records, fields, filled)
    bad = F.col("reason").isNotNull()
    landed = write_and_read(
        parsed.withColumn("line", F.when(bad, F.col("line"))).withColumn("quarantined", bad),
        target, ["quarantined", "year"])
    return landed.where(~F.col("quarantined")).drop("line", "reason", "quarantined")
