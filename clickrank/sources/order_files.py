"""Order exports: CSV files whose columns and column order vary from file to file.

Spark's CSV reader applies one column order to all files, so it would silently mix up prices and
quantities. The files are read as splittable text and each line is parsed with its file's header.
Each record is a single line: quoted fields may contain commas, but not line breaks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    flatten,
    get,
    length,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from clickrank import schemas
from clickrank.errors import BadInputError
from clickrank.functions.instants import floor_div, format_iso_utc, parse_iso_timestamp
from clickrank.functions.payloads import INTEGER_PATTERN
from clickrank.sources.files import read_file_stream
from clickrank.storage import materialize, materialized

# Matches one field and its trailing comma; commas inside quotes are part of the field.
_FIELD_PATTERN = r'\G((?:"[^"]*+"|[^,"]++|")*+),'
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, glob pattern or folder (recursively) as ``file, starts_file, line``."""
    return _with_file_metadata(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Streaming version of :func:`read_lines`. Each new file is read once, in a single batch."""
    return _with_file_metadata(read_file_stream(spark, path, "text"))


def load_orders(
    lines: DataFrame, write: Callable[[DataFrame], None], strict: bool = False
) -> int:
    """Pass the accepted orders to ``write`` and return the number of rejected lines.

    The output includes every column found in a header; those outside the order schema are strings.
    In strict mode, any rejected line raises ``BadInputError`` before anything is written.
    """
    header_metrics = Observation()
    column_names = flatten(collect_set(when(col("is_header"), col("names")))).alias(
        "names"
    )
    observed_headers = extract_file_headers(lines).observe(
        header_metrics, count_if("is_header").alias("headers"), column_names
    )
    with materialized(observed_headers) as headers:
        parsed = parse_lines(
            lines, headers, _schema_from_header(header_metrics.get["names"])
        )
        header_count = header_metrics.get["headers"]
        if strict and (
            rejected_count := parsed.filter("problem IS NOT NULL").count()
            - header_count
        ):
            raise BadInputError(f"{rejected_count} order lines were rejected")
        parse_metrics = Observation()
        observed_lines = parsed.observe(
            parse_metrics, count("problem").alias("problems")
        )
        write(observed_lines.filter("problem IS NULL").select("order.*"))
        return parse_metrics.get["problems"] - header_count


def export_orders(orders: DataFrame, path: str) -> None:
    """Write orders to a new folder as CSV files that round-trip to the same rows."""
    formatted = orders.select(*schemas.ORDER).withColumn(
        "order_ts", format_iso_utc("order_ts")
    )
    formatted.write.csv(path, header=True)


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Apply :func:`parse_headers` to each file's first line. Input must still be in read order."""
    numbered = lines.filter("starts_file").withColumn(
        "row", monotonically_increasing_id()
    )
    # Non-header lines share one grouping key, so each file aggregates to a few rows per task.
    header_candidate = when(col("line").contains("product_id"), col("line")).otherwise(
        ""
    )
    return parse_headers(
        numbered.groupBy("file", header_candidate.alias("line"))
        .agg(F.min("row").alias("row"))
        .groupBy("file")
        .agg(min_by("line", "row").alias("first_line"))
    )


def parse_headers(first_lines: DataFrame) -> DataFrame:
    """Parse each file's ``first_line`` into column ``names`` and check for the required columns."""
    required_columns = list(schemas.EXPORTED_ORDER)
    is_header = size(array_intersect("names", lit(required_columns))) == len(
        required_columns
    )
    parsed = first_lines.withColumn("names", _parse_values(col("first_line")))
    return parsed.withColumn("is_header", is_header)


def parse_lines(
    lines: DataFrame,
    headers: DataFrame,
    schema: schemas.Schema = schemas.EXPORTED_ORDER,
) -> DataFrame:
    """Parse each non-blank line into a typed ``order`` and a ``problem`` (null if accepted).

    Values are trimmed, including inside quotes. They are null if empty, missing from the file, or
    unparseable in an optional column. ``problem`` is one of ``no_header``, ``repeated_header``
    (a line equal to the first), ``wrong_field_count`` or ``unreadable_number``.
    """
    raw_columns = {name: f"text_{index}" for index, name in enumerate(schema)}
    positions = {
        name: (array_position("names", name) - 1).cast("int") for name in schema
    }
    order = struct(
        *(
            _cast_field(col(raw_columns[name]), schema[name]).alias(name)
            for name in schema
        )
    )
    parsed = (
        lines.filter(trim("line") != "")
        .join(headers, "file", "left")
        .withColumn("fields", _split_fields(col("line")))
        .withColumns(
            {
                raw_columns[name]: _unquote(get("fields", positions[name]))
                for name in schema
            }
        )
        .withColumn("order", order)
    )
    rejection_reason = (
        when(expr("is_header IS NOT TRUE"), "no_header")
        .when(col("line") == col("first_line"), "repeated_header")
        .when(size("fields") != size("names"), "wrong_field_count")
    )
    for name in schemas.EXPORTED_ORDER:
        cast_failed = col("order")[name].isNull() & (col(raw_columns[name]) != "")
        rejection_reason = rejection_reason.when(cast_failed, "unreadable_number")
    return parsed.select("file", "line", "order", rejection_reason.alias("problem"))


def summarize_line_outcomes(archived: DataFrame) -> DataFrame:
    """Count lines by file and load outcome for exports stored as ``file_name, line_no, line_text``.

    Each ``outcome`` is ``accepted`` or a rejection reason from :func:`parse_lines`, and includes an
    example line. A valid header on line 1 is excluded.
    """
    lines = archived.withColumnsRenamed({"file_name": "file", "line_text": "line"})
    first_lines = lines.filter("line_no = 1").select(
        "file", col("line").alias("first_line")
    )
    headers = materialize(parse_headers(first_lines.distinct()))
    invalid_headers = headers.filter("NOT is_header").select("file", "first_line")
    lines_to_parse = (
        lines.filter("line_no != 1").select("file", "line").union(invalid_headers)
    )
    outcome = coalesce("problem", lit("accepted")).alias("outcome")
    return (
        parse_lines(lines_to_parse, headers)
        .groupBy(col("file").alias("file_name"), outcome)
        .agg(count("*").alias("line_count"), F.min("line").alias("example_line"))
    )


def unpack_files(
    archived: DataFrame, path: str, lines_per_part: int = 1_000_000
) -> None:
    """Write exports archived as ``file_name, line_no, line_text`` to a new folder as CSV files.

    Large exports are split into parts, each with the header, so no single task writes all of one.
    Folders are named by a hash, since the original file name may be invalid on the file system.
    """
    lines = archived.select(
        md5("file_name").alias("export"),
        floor_div("line_no", lines_per_part).alias("part"),
        "line_no",
        # An embedded line break must not split one malformed line into two that might be accepted.
        regexp_replace("line_text", "[\r\n]", "\N{REPLACEMENT CHARACTER}").alias(
            "line_text"
        ),
    )
    is_first_line = col("line_no") == 1
    headers = (
        lines.select("export", "part")
        .distinct()
        .join(
            lines.filter(is_first_line).select("export", "line_text"), "export", "left"
        )
        .fillna({"line_text": ""})
    )
    (
        lines.filter(~is_first_line)
        .unionByName(headers, allowMissingColumns=True)
        .repartition("export", "part")
        .sortWithinPartitions("export", "part", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("export", "part")
        .option("maxRecordsPerFile", 0)
        .text(path)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file"),
        (col("_metadata.file_block_start") == 0).alias("starts_file"),
        col("value").alias("line"),
    )


def _split_fields(line: Column) -> Column:
    quote_aware = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), quote_aware).otherwise(split(line, ","))


def _parse_values(line: Column) -> Column:
    return transform(_split_fields(line), _unquote)


def _unquote(field: Column) -> Column:
    trimmed = trim(field)
    unquoted = trim(trimmed.substr(lit(2), length(trimmed) - 2))
    return when(trimmed.like('"%"'), unquoted).otherwise(trimmed)


def _schema_from_header(column_names: list[str]) -> schemas.Schema:
    """Build a schema with the known order columns first, then any extra columns as strings.

    Names are deduplicated ignoring case, since table columns are case-insensitive.
    """
    all_columns = {*column_names, *schemas.EXPORTED_ORDER}
    schema = {
        name: data_type
        for name, data_type in schemas.ORDER.items()
        if name in all_columns
    }
    for name in sorted(all_columns):
        if name and name.lower() not in map(str.lower, schema):
            schema[name] = "string"
    return schema


def _cast_field(text: Column, data_type: str) -> Column:
    if data_type == "bigint":
        return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if data_type == "double":
        number = text.try_cast(data_type)
        return when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return (
        parse_iso_timestamp(text) if data_type == "timestamp" else nullif(text, lit(""))
    )
