"""Read and write the CSV exchange format: UTF-8 with headers, with text values preserved exactly.

Spark's CSV reader either assumes one line separator and one header per directory, or rewrites line
breaks inside values. Files are therefore read as text and parsed with regular expressions on the
executors, each against its own header. Records may end in LF or CRLF, even within one file. Large files
are first split into chunks on record boundaries, so no task has to hold an entire large file in memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from launchcurve.errors import MissingColumnsError, MissingInputError
from launchcurve.sources.scratch import changed_settings, materialize

# Files up to this size are read as a single chunk, without a shuffle. Output files are capped to stay below it.
PIECE_BYTES = 1 << 26
ROWS_PER_FILE = 100_000
# Lines per block when reading larger files. A prime keeps block boundaries from repeatedly landing mid-record.
BLOCK_LINES = 4099

# A field is a quoted section (quotes escaped by doubling), or any text up to a comma or line ending.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z|\A\x{{FEFF}}){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
# Matches a sequence of lines that does not end inside a quoted field.
_CLOSED_QUOTES_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+[,\n])*+\z'

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_chunks(spark: SparkSession, location: str) -> DataFrame:
    """Read non-empty files as chunks of complete records.

    Each row holds the chunk's ``content``, its record offset (``records_before``), the source ``file``,
    that file's ``header``, and any ``name=value`` partition columns.
    """

    def scan_files(predicate: Column, **options) -> DataFrame:
        return (
            _read_text(spark, location, **options)
            .filter(predicate)
            .withColumn("file", F.col("_metadata.file_path"))
        )

    is_large = F.col("_metadata.file_size") > PIECE_BYTES
    # The line reader cannot tell whether a file ended with a newline. Always append one so both read paths agree.
    small_files_df = (
        scan_files(~is_large, wholetext=True)
        .withColumn("content", F.concat("value", F.lit("\n")))
        .drop("value")
    )
    chunks_df = small_files_df.withColumns(
        {"records_before": F.lit(0).cast("long"), "header": _first_record()}
    )
    if not (lines := scan_files(is_large, lineSep="\n")).isEmpty():
        chunks_df = chunks_df.unionByName(
            _add_record_offsets(_merge_quoted_blocks(_group_lines_into_blocks(lines)))
        )
    return chunks_df.withColumn("header", _fields("header"))


def last_record_no() -> Column:
    """Return the last ``record_no`` of a chunk from ``read_chunks``, or 0 if the file has no data records so far."""
    return F.greatest(F.col("records_before") + _record_count() - 1, F.lit(0))


def parse_records(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into data records with a 1-based ``record_no`` and string ``fields``, skipping headers."""
    exploded_records = F.posexplode(
        F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0)
    ).alias("record_no", "record")
    numbered_df = chunks_df.select("*", exploded_records).withColumn(
        "record_no", F.col("records_before") + F.col("record_no")
    )
    parsed_df = numbered_df.filter("record_no > 0").withColumn(
        "fields", _fields("record")
    )
    return parsed_df.drop("content", "header", "records_before", "record")


def parse_typed_rows(
    chunks_df: DataFrame,
    schema: StructType,
    aliases: Mapping[str, str] | None = None,
    key: str | None = None,
) -> DataFrame:
    """Parse chunks into ``schema``, matching columns by name or alias. Empty, missing or invalid fields become null.

    The ``key`` column is never null in a table, so an empty key field is read as an empty string.
    """
    indexed_df = chunks_df.withColumn(
        "places",
        F.array(*[_header_position(name, aliases or {}) for name in schema.names]),
    )

    def build_cast_expr(index: int, field: StructField) -> str:
        text = f"try_element_at(fields, places[{index}])"
        text = (
            field.name
            if field.name in chunks_df.columns
            else text if field.name == key else f"nullif({text}, '')"
        )
        if isinstance(field.dataType, IntegralType):
            # Integers exported from a float column have a trailing '.0'.
            text = f"IF(endswith({text}, '.0'), substring_index({text}, '.', 1), string({text}))"
        return f"try_cast({text} AS {field.dataType.simpleString()}) AS {field.name}"

    return parse_records(indexed_df).selectExpr(
        *[build_cast_expr(index, field) for index, field in enumerate(schema)]
    )


def read_first_header(spark: SparkSession, location: str) -> list[str]:
    """Return the header of one file, reading only its first lines. Raise if all files are empty."""
    header_row = (
        _read_text(spark, location)
        .filter("value != ''")
        .select(_fields("value"))
        .first()
    )
    if header_row is None:
        raise MissingInputError(f"there is no table in {location}")
    return header_row[0]


def parse_and_validate_rows(
    chunks_df: DataFrame,
    schema: StructType,
    required: Sequence[str],
    aliases: Mapping[str, str],
    key: str | None,
) -> DataFrame:
    """Run ``parse_typed_rows`` and checkpoint the result, validating file headers in the same pass.

    Raise ``MissingColumnsError`` on the first file that lacks required columns, naming the file and those columns.
    """
    missing_columns = [
        F.when(_header_position(name, aliases).isNull(), name)
        for name in required
        if name not in chunks_df.columns
    ]
    error_message = F.format_string("%s lacks required columns: %s", "file", "absent")
    checked_df = chunks_df.withColumn("absent", F.concat_ws(", ", *missing_columns))
    valid_df = checked_df.filter(
        F.assert_true(F.col("absent") == "", error_message).isNull()
    ).drop("absent")
    try:
        return materialize(parse_typed_rows(valid_df, schema, aliases, key))
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise MissingColumnsError(
            error.getMessageParameters()["errorMessage"]
        ) from None


def build_writer(df: DataFrame) -> DataFrameWriter:
    """Build a CSV writer that writes nulls, empty strings and NaN as empty fields."""
    nan_to_null = {
        name: F.expr(f"nanvl({name}, NULL)")
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return (
        df.withColumns(nan_to_null)
        .write.format("csv")
        .options(
            **_CSV_OPTIONS, lineSep="\n", quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
        )
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    )


def _read_text(spark: SparkSession, location: str, **options) -> DataFrame:
    """Read text files with capped listing parallelism; Spark defaults to one task per directory, up to 10,000."""
    parallelism = 2 * spark.sparkContext.defaultParallelism
    with changed_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism)},
    ):
        return spark.read.text(location, **options)


def _group_lines_into_blocks(lines: DataFrame) -> DataFrame:
    """Concatenate consecutive lines into ``content``, keyed by a ``block`` ID that increases within each file."""
    file_columns = [name for name in lines.columns if name != "value"]
    indexed_df = lines.withColumns(
        {
            "split": F.col("_metadata.file_block_start"),
            "line": F.monotonically_increasing_id(),
        }
    )
    block_id = F.expr(f"struct(split, line DIV {BLOCK_LINES} AS number) AS block")
    return materialize(
        indexed_df.groupBy(*file_columns, block_id).agg(
            _concat_in_order("line", F.concat("value", F.lit("\n")))
        )
    )


def _merge_quoted_blocks(blocks: DataFrame) -> DataFrame:
    """Merge each block that starts inside a quoted field into the preceding block.

    A block either preserves the quote state, toggles it, or resets it to a fixed value. A block's
    initial state therefore follows from the most recent reset and the number of toggles since.
    The window processes only two flags per block, not the text.
    """
    opens_quote, keeps_quote_open = (
        ~F.concat(F.lit(prefix), "content").rlike(_CLOSED_QUOTES_PATTERN)
        for prefix in ("", '"')
    )
    running_window = Window.partitionBy("file").orderBy("block")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    chunk_ids_df = (
        blocks.select(
            "file",
            "block",
            opens_quote.alias("opens"),
            keeps_quote_open.alias("stays_open"),
        )
        .withColumn(
            "flipped",
            F.expr("count_if(opens AND NOT stays_open)").over(preceding_window) % 2
            == 1,
        )
        .withColumn(
            "known",
            F.last(F.expr("IF(opens = stays_open, opens != flipped, NULL)"), True).over(
                preceding_window
            ),
        )
        .select(
            "file",
            "block",
            F.expr("count_if(coalesce(known, false) = flipped)")
            .over(running_window)
            .alias("piece"),
        )
    )
    file_columns = [name for name in blocks.columns if name not in ("block", "content")]
    chunks_df = (
        blocks.join(chunk_ids_df, ["file", "block"])
        .groupBy(*file_columns, "piece")
        .agg(_concat_in_order("block", F.col("content")))
    )
    # The line reader already stripped the file's BOM. Prepend a newline so a chunk's leading U+FEFF is kept as data.
    return materialize(
        chunks_df.withColumn("content", F.concat(F.lit("\n"), "content"))
    )


def _add_record_offsets(chunks_df: DataFrame) -> DataFrame:
    running_window = Window.partitionBy("file").orderBy("piece")
    offsets_df = chunks_df.select(
        "file", "piece", _record_count().alias("size"), _first_record().alias("first")
    ).select(
        "file",
        "piece",
        (F.sum("size").over(running_window) - F.col("size")).alias("records_before"),
        F.min_by("first", F.expr("struct(size = 0, piece)"))
        .over(Window.partitionBy("file"))
        .alias("header"),
    )
    return chunks_df.join(offsets_df, ["file", "piece"]).drop("piece")


def _concat_in_order(order: str, text: Column) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order, text.alias("text"))))["text"], ""
    ).alias("content")


def _first_record() -> Column:
    return F.regexp_extract("content", _RECORD_PATTERN, 0)


def _record_count() -> Column:
    return F.regexp_count("content", F.lit(_RECORD_PATTERN))


def _fields(record: str) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    unquoted_fields = F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
        ),
        unquote,
    )
    return F.when(F.col(record).contains('"'), unquoted_fields).otherwise(
        F.split(record, ",")
    )


def _header_position(name: str, aliases: Mapping[str, str]) -> Column:
    """Return the column's 1-based position in the file header, or null if it is missing."""
    position_exprs = ", ".join(
        f"array_position(header, '{candidate}')"
        for candidate in (name, aliases.get(name, name))
    )
    return F.expr(f"int(nullif(greatest({position_exprs}), 0))")
