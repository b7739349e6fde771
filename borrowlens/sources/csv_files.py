"""CSV hand-off files and raw CSV intake lines.

``write_csv``/``read_csv`` are the preparation-to-training hand-off: a header row,
overwrite on write, and either a declared schema or type inference on read.

``parse_intake`` turns raw intake lines (file_name, line_no, line) into typed
borrower records. Every line is parsed on its own by Spark's CSV reader
(``from_csv``): a record never spans lines here, so an unbalanced quote simply
marks the line as malformed. Fields are mapped by the file's own header, so files
may order their columns differently. Malformed lines are returned separately for
quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borrowlens import spec
from borrowlens.functions.casts import INTEGER_PATTERN, lenient_float, strip_space

# A double-quoted segment; a doubled quote inside a field splits it into two segments.
QUOTED_SEGMENT = r'"[^"]*"'


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header row, replacing the folder's content."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header; a declared schema skips the inference pass."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(lines, headers) of the CSV files in a folder, for ``parse_intake``.

    Large files are split over many tasks. ``line_no`` therefore only rises within a file,
    and a file's header is the first line of its first split.
    """
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    lines = text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )
    headers = lines.groupBy("file_name").agg(F.min_by("line", F.struct("split_start", "line_no")).alias("line"))
    return lines.drop("split_start"), headers


def _strip_cr(c) -> F.Column:
    return F.regexp_replace(c, "\r$", "")


def _typed(field, dtype) -> F.Column:
    if isinstance(dtype, T.IntegerType):
        t = strip_space(field)
        return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))
    if isinstance(dtype, T.DoubleType):
        return lenient_float(field, "double")
    return field


def parse_intake(lines: DataFrame, headers: DataFrame | None = None, schema: T.StructType = spec.RAW_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """(records, malformed) from raw CSV lines.

    records: one row per data line, with ``schema``'s names and types in its order,
    plus file_name and line_no. Blank lines and copies of the header are skipped.
    malformed: (file_name, line_no, line, reason) for lines with an odd number of
    quotes or a field count other than the header's.
    ``headers`` gives each file's header line; by default it is the line numbered 1.
    """
    wire_to_column = {spec.WIRE_NAMES.get(f.name, f.name): f.name for f in schema.fields}
    text = lines.select("file_name", "line_no", "line", _strip_cr(F.col("line")).alias("text"))
    headers = (lines.filter(F.col("line_no") == 1) if headers is None else headers).select("file_name", _strip_cr(F.col("line")).alias("header_text"))
    headers = headers.withColumn("header", F.split(F.col("header_text"), ",", -1))
    body = text.join(headers, "file_name", "left")
    body = body.filter((F.trim(F.col("text")) != "") & ~F.col("text").eqNullSafe(F.col("header_text")))
    quotes = F.length(F.col("text")) - F.length(F.replace(F.col("text"), F.lit('"'), F.lit("")))
    unquoted = F.regexp_replace(F.col("text"), QUOTED_SEGMENT, "")
    n_fields = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1
    body = body.withColumns({"n_fields": n_fields, "odd_quotes": quotes % 2 == 1})
    reason = (
        F.when(F.col("header").isNull(), F.lit("no header"))
        .when(F.col("odd_quotes"), F.lit("unbalanced quote"))
        .when(F.col("n_fields") != F.size("header"), F.lit("field count"))
        .when(F.col("n_fields") != F.lit(len(schema.fields)), F.lit("field count"))
    )
    body = body.withColumn("reason", reason)
    malformed = body.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    good = body.filter(F.col("reason").isNull())
    # Each step is its own projection so that every line is parsed once and every
    # field looked up once, not once per use.
    positional = "struct<" + ",".join(f"c{i}:string" for i in range(len(schema.fields))) + ">"
    parsed = F.from_csv(F.col("text"), positional, {"escape": '"', "mode": "PERMISSIVE"})
    cells = good.select("file_name", "line_no", "header", parsed.alias("parsed")).select(
        "file_name",
        "line_no",
        "header",
        F.array(*[F.nullif(F.col(f"parsed.c{i}"), F.lit("")) for i in range(len(schema.fields))]).alias("cells"),
    )
    texts = cells.select(
        "file_name",
        "line_no",
        *[
            F.try_element_at(F.col("cells"), F.array_position(F.col("header"), F.lit(wire)).cast("int")).alias(name)
            for wire, name in wire_to_column.items()
        ],
    )
    records = texts.select(
        "file_name",
        "line_no",
        *[_typed(F.col(f.name), f.dataType).cast(f.dataType).alias(f.name) for f in schema.fields],
    )
    return records, malformed
