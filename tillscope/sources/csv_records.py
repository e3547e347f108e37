"""Parallel CSV record reader that supports line breaks in quoted values.

Spark's CSV reader binds columns by position, cannot split multiline files, alters quoted line
endings and lets an unclosed quote consume the rest of a file. This module reads files as plain
lines, in blocks of any size. Only a line with an odd number of quotes can open or close a multiline
value, so those few lines determine the record boundaries, and only the lines of multiline records
are shuffled. Each record is then validated separately: a file is either read exactly or rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    decode,
    explode,
    first,
    isnull,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillscope.errors import InvalidDataError, MissingInputError
from tillscope.functions import csv_text
from tillscope.functions.rows import evaluate_once
from tillscope.operators.joins import fits_broadcast, split_by_bloom_filter
from tillscope.operators.stacking import union_all
from tillscope.sources.scratch import materialize, spool
from tillscope.sources.tables import create_literal_table

# Encodings supported by Spark that use a single-byte line terminator.
SUPPORTED_ENCODINGS = ("UTF-8", "ISO-8859-1", "US-ASCII")


@dataclass(frozen=True)
class CsvRecords:
    """The `headers` (`file`, `names`) and `records` (`file`, `serial`, `text`, `fields`) of a path.

    `file` is a hash of the file path. Each header also appears in `records`, with a `serial` equal
    to `header_serial`. `fields` holds raw values, quotes included, or null for a malformed record.
    """

    scan: DataFrame
    headers: DataFrame
    records: DataFrame

    def refusal(self, file_hash: int, fault: str) -> InvalidDataError:
        """Build a parse error that reports `fault` and the path of the affected file."""
        return _build_parse_error(self.scan, file_hash, fault)


def read_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> CsvRecords:
    """Read CSV headers and records, scanning each file once.

    Records end with LF or CRLF, and blank lines between them are skipped. Raises an error naming
    the file if its header is missing or invalid, or if it ends with an unclosed quote.
    """
    if encoding.upper() not in SUPPORTED_ENCODINGS:
        raise InvalidDataError(
            f"CSV must be encoded in one of {', '.join(SUPPORTED_ENCODINGS)}"
        )
    scan = spark.read.text(path, lineSep="\n")
    text = col("value")
    if encoding.upper() == "ISO-8859-1":
        text = decode(text.cast("binary"), encoding)
    lines = spool(
        scan.select(
            _hash_file_path("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            text.alias("text"),
        )
    )
    blocks = materialize(_summarise_blocks(lines))
    header = csv_text.split_fields_strict(_strip_carriage_return(col("header.text")))
    headers = blocks.filter("ends_file AND header IS NOT NULL").select(
        "file",
        col("header.serial").alias("header_serial"),
        transform(
            header, lambda name: coalesce(csv_text.parse_field(name), name)
        ).alias("names"),
        "inside",
    )
    fault = (
        when(col("inside"), "a quote is never closed")
        .when(
            isnull("names") | array_join("names", "").contains("\r"),
            "a malformed header",
        )
        .when(array_distinct("names") != col("names"), "a column is named twice")
    )
    header_count, first_fault = headers.agg(count("*"), first_fault_of(fault)).first()
    _require_file_headers(scan, headers, header_count, path)
    if first_fault:
        raise _build_parse_error(scan, *first_fault)
    records = _assemble_records(
        lines, materialize(_find_multiline_record_lines(blocks))
    )
    fields = evaluate_once(fields=csv_text.split_fields_strict(col("text")))
    return CsvRecords(scan, headers.drop("inside"), records.select("*", fields))


def first_fault_of(fault: Column) -> Column:
    """Aggregate to the minimum (`file`, `fault`) with a non-null `fault`, or null if none."""
    return F.min(when(fault.isNotNull(), struct("file", fault.alias("fault"))))


def _get_file_paths(scan: DataFrame) -> DataFrame:
    paths = create_literal_table(
        scan.sparkSession, zip(scan.inputFiles()), "path string"
    )
    return paths.withColumn("file", _hash_file_path("path"))


def _hash_file_path(path_column: str) -> Column:
    # Normalise the URI: Spark formats a path without a host with either one slash or three.
    return xxhash64(replace(path_column, lit(":///"), lit(":/")))


def _build_parse_error(scan: DataFrame, file_hash: int, fault: str) -> InvalidDataError:
    path = _get_file_paths(scan).filter(col("file") == file_hash).first().path
    return InvalidDataError(f"{path} could not be read or parsed: {fault}")


def _require_file_headers(
    scan: DataFrame, headers: DataFrame, header_count: int, path: str
) -> None:
    """Raise if there are no input files or if any file has no header.

    An empty file produces no rows, so it would otherwise hide a failed export.
    """
    # Count in the JVM to avoid fetching every path.
    file_count = len(scan._jdf.inputFiles())
    if not file_count:
        raise MissingInputError(f"There is no file in {path}")
    if file_count > header_count:
        empty_path = (
            _get_file_paths(scan)
            .join(headers, "file", "left_anti")
            .agg(F.min("path"))
            .first()[0]
        )
        raise InvalidDataError(f"{empty_path} is empty")


def _is_blank(text: Column) -> Column:
    return when(F.ascii(text) <= ord(" "), text.rlike(r"\A\s*\z")).otherwise(False)


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _with_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `inside`, which is true if a quote is open after each transition.

    A transition first clears the state if `resets` is set, then toggles it if `flips` is set.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flips = col("flips").cast("int")
    flips_at_reset = F.max(
        when(col("resets"), col("flipped") - flips).otherwise(0)
    ).over(running_window)
    with_flip_count = transitions.withColumn(
        "flipped", F.sum(flips).over(running_window)
    )
    return with_flip_count.withColumn(
        "inside", (col("flipped") - flips_at_reset) % 2 == 1
    )


def _summarise_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per block with its file's header and the `marks` where quotes open or close.

    A line with an odd number of quotes closes an open value. Otherwise it opens one, unless the
    quote is inside an unquoted field. Each block's first mark carries over the quote state from
    the end of the previous block.
    """
    text = col("text")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    quote_mark = struct("serial", csv_text.has_unclosed_quote(text).alias("flips"))
    blocks = lines.groupBy("file", "block").agg(
        F.min("serial").alias("first"),
        F.max("serial").alias("last"),
        F.min(when(~_is_blank(text), struct("serial", "text"))).alias("header"),
        sort_array(collect_list(when(quote_count % 2 == 1, quote_mark))).alias("marks"),
    )

    def ends_in_quotes(starts_in_quotes: bool) -> Column:
        return aggregate(
            "marks",
            lit(starts_in_quotes),
            lambda in_quotes, mark: ~in_quotes & mark.flips,
        )

    file_window = Window.partitionBy("file").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_mark = struct(
        last(array_max("marks.serial"), ignorenulls=True)
        .over(preceding_window)
        .alias("serial"),
        lag("inside", default=False).over(file_window).alias("flips"),
    )
    transition_columns = {
        "flips": ends_in_quotes(False),
        "resets": ends_in_quotes(False) == ends_in_quotes(True),
    }
    return _with_quote_state(
        blocks.withColumns(transition_columns), file_window
    ).withColumns(
        {
            "header": first("header", ignorenulls=True).over(file_window),
            "marks": array_prepend("marks", carryover_mark),
            "ends_file": lead("block").over(file_window).isNull(),
        }
    )


def _find_multiline_record_lines(blocks: DataFrame) -> DataFrame:
    """Map the `serial` of each line in a multiline record to that of its first line (`opener`)."""
    marks = blocks.select("first", "last", posexplode("marks").alias("place", "mark"))
    block_window = Window.partitionBy("first").orderBy("place")
    is_carryover = col("place") == 0
    transitions = marks.select("*", "mark.*").withColumn("resets", ~col("flips"))
    start = when(is_carryover, col("first")).otherwise(col("serial"))
    return (
        _with_quote_state(transitions, block_window)
        .withColumn("end", coalesce(lead("serial").over(block_window), "last"))
        .filter("inside")
        .select(col("serial").alias("opener"), explode(sequence(start, "end")))
        .toDF("opener", "serial")
    )


def _with_record_start(lines: DataFrame, multiline_index: DataFrame) -> DataFrame:
    """Add `opener` without shuffling lines that are known to be single-line records."""
    if fits_broadcast(multiline_index):
        return lines.join(broadcast(multiline_index), "serial", "left")
    candidates, single_line_records = split_by_bloom_filter(
        lines, multiline_index.select("serial")
    )
    return union_all(
        candidates.join(multiline_index, "serial", "left"), single_line_records
    )


def _assemble_records(lines: DataFrame, multiline_index: DataFrame) -> DataFrame:
    tagged_lines = _with_record_start(lines, multiline_index)
    ordered_text = sort_array(collect_list(struct("serial", "text")))["text"]
    single_line_records = tagged_lines.filter("opener IS NULL").select(
        "file", "serial", "text"
    )
    multiline_groups = tagged_lines.filter("opener IS NOT NULL").groupBy(
        "file", "opener"
    )
    records = single_line_records.union(
        multiline_groups.agg(array_join(ordered_text, "\n"))
    )
    text = col("text")
    return records.filter(~_is_blank(text)).withColumn(
        "text", _strip_carriage_return(text)
    )
