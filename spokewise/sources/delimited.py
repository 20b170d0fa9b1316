"""Read UTF-8 CSV files into a grid. The first record of each file is its header.

Byte-order marks and blank lines are skipped. Quoted fields may contain commas, line breaks and
doubled quotes; unquoted fields are trimmed of spaces and tabs. Empty and NA fields become null.
A quote opens a field only at the field's start, and only if a later quote closes it; any other
quote is a literal character.

Spark's built-in CSV source matches columns across files by position and cannot split files with
multiline fields. Column order varies between these files, so they are parsed with column
expressions that preserve each file's header.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_list,
    concat,
    explode,
    format_string,
    get,
    lag,
    length,
    lit,
    ltrim,
    max_by,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    rtrim,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from spokewise.functions.names import col, cols
from spokewise.operators.joins import join_group_summary, left_join
from spokewise.operators.sizing import repartition_if_small
from spokewise.sources.files import CSV_FILES, list_large_files, read_files, read_lines
from spokewise.sources.grid import with_skipped_files
from spokewise.storage.scratch import materialize, replace

NULL_FIELDS = ("", "NA")
# Files up to this size are read by a single task. This is also the maximum record size.
WHOLE_FILE_BYTES = 128 * 1024 * 1024

_WITHIN_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_WITHIN_QUOTES}"'
_FIELD = rf"[ \t]*+((?:{_QUOTED})?+[^,\n]*+)"
_BETWEEN_RECORDS = r"\G(?:\A\x{FEFF})?+[ \t\r\n]*+"
_RECORD = rf"{_BETWEEN_RECORDS}(?!\z)({_FIELD}(?:,{_FIELD})*+)"

# The same grammar per line: match lines that end inside quotes, starting outside or inside them.
_UNCLOSED = rf'(?:[ \t]*+(?:{_QUOTED}|(?!"))[^,]*+,)*+[ \t]*+"{_WITHIN_QUOTES}\z'
_OPEN_FROM_OUTSIDE = rf"\A[ \t\r]*+{_UNCLOSED}"
_OPEN_FROM_INSIDE = rf'\A{_WITHIN_QUOTES}(?:\z|"[^,]*+,{_UNCLOSED})'
_CAN_CLOSE = rf'\A{_WITHIN_QUOTES}"'
_BLOCK = ["file_id", "block"]


def parse_csv_grid(files: DataFrame) -> DataFrame:
    """Parse a DataFrame holding each file's full ``content`` into a grid."""
    metadata_columns = cols(files.drop("content").columns)
    records = regexp_extract_all(col("content").cast("string"), lit(_RECORD), 1)
    # Explode a single-element array so Spark does not re-parse the file for each header check.
    header = explode(array(_parse_fields(get("records", 0))))
    exploded = (
        files.select(*metadata_columns, records.alias("records"))
        .select(*metadata_columns, "records", header.alias("header"))
        .select(
            *metadata_columns,
            "header",
            posexplode_outer("records").alias("index", "record"),
        )
    )
    index = coalesce("index", lit(0)).cast("long")
    return repartition_if_small(exploded).select(
        *metadata_columns, *_grid_columns(index + 1, index == 0, lit(None))
    )


def read_csv_grid(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read all CSV files under ``path`` into a grid, regardless of size.

    Large files are split across tasks and produce the same rows as a whole-file read. A record
    larger than ``WHOLE_FILE_BYTES`` has an error in ``problem`` instead of cells.
    """
    grid = parse_csv_grid(
        read_files(spark, path, CSV_FILES, up_to_bytes=whole_file_bytes)
    )
    grid = with_skipped_files(grid, path, CSV_FILES)
    large_files = list_large_files(spark, path, CSV_FILES, whole_file_bytes)
    if large_files.isEmpty():
        return grid

    records = _assemble_records(
        _assign_record_numbers(read_lines(spark, path, CSV_FILES, whole_file_bytes))
    )
    first_records = left_join(large_files, records.filter("number = 1"), ["file_id"])
    header_rows = materialize(
        first_records.withColumn("header", _parse_fields(col("record")))
    )
    headers = header_rows.select(*large_files.columns, "header")
    data_rows = join_group_summary(
        records.filter("number > 1"), headers, ["file_id"], skewed=True
    )

    header_columns = _grid_columns(lit(1), lit(True), col("problem"))
    data_columns = _grid_columns(col("number"), lit(False), col("problem"))
    return grid.union(header_rows.select(*large_files.columns, *header_columns)).union(
        data_rows.select(*large_files.columns, *data_columns)
    )


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Assign each record's lines its ``number``, and flag single-line records with ``is_whole``.

    Whether a line ends inside quotes depends on whether it starts inside them. Each line, and
    likewise each block of lines, resets, preserves or toggles that state. Each block's transition
    is computed independently, then the transitions are composed to find each block's initial state.
    """
    text = col("text")
    block_window = (
        Window.partitionBy(_BLOCK)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    opens_quote = text.rlike(_OPEN_FROM_OUTSIDE)
    transitions = {
        "flips": opens_quote.cast("long"),
        "resets": opens_quote == text.rlike(_OPEN_FROM_INSIDE),
    }
    line_states = materialize(
        _accumulate_quote_state(lines.withColumns(transitions), block_window)
    )
    close_position = when(text.rlike(_CAN_CLOSE), struct("block", "place"))
    blocks = line_states.groupBy(_BLOCK).agg(
        *[max_by(name, "place").alias(name) for name in transitions],
        F.max(close_position).alias("closer"),
    )
    last_close_position = (
        F.max("closer").over(Window.partitionBy("file_id")).alias("last_closer")
    )
    initial_states = _accumulate_quote_state(blocks, preceding_window).select(
        *_BLOCK, col("flips").alias("start"), last_close_position
    )

    flips = col("flips") + when(col("resets"), 0).otherwise(col("start"))
    is_closed_later = (struct("block", "place") < col("last_closer")).eqNullSafe(True)
    flagged_lines = line_states.join(initial_states, _BLOCK).withColumn(
        "goes_on", (flips % 2 == 1) & is_closed_later
    )
    # A record never ends with a blank line, so drop blank lines outside quoted fields.
    record_lines = flagged_lines.filter(col("goes_on") | text.rlike(r"[^ \t\r]"))
    ends_record = (~col("goes_on")).cast("long")
    record_offset = (F.sum(ends_record).over(block_window) - ends_record).alias(
        "before"
    )
    follows_record_end = ~lag("goes_on", 1, True).over(
        Window.partitionBy(_BLOCK).orderBy("place")
    )
    is_whole = (follows_record_end & ~col("goes_on")).alias("is_whole")
    lines_with_offsets = replace(
        line_states,
        record_lines.select(*lines.columns, "goes_on", record_offset, is_whole),
    )

    record_counts = lines_with_offsets.groupBy(_BLOCK).agg(
        F.sum(ends_record).alias("records")
    )
    first_record_number = (
        coalesce(F.sum("records").over(preceding_window), lit(0)) + 1
    ).alias("first")
    numbered = lines_with_offsets.join(
        materialize(record_counts.select(*_BLOCK, first_record_number)), _BLOCK
    )
    return numbered.withColumn("number", col("first") + col("before"))


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose transitions over a window: flag any ``resets`` and count ``flips`` since the last."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = transitions.withColumn(
        "through", F.sum("flips").over(running_window)
    )
    flips_before_reset = F.max(when(col("resets"), col("through") - col("flips"))).over(
        window
    )
    flips = coalesce(F.sum("flips").over(window), lit(0)) - coalesce(
        flips_before_reset, lit(0)
    )
    return running_totals.withColumns(
        {"flips": flips, "resets": flips_before_reset.isNotNull()}
    ).drop("through")


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Combine lines into one row per ``record``, with its file_id, ``number`` and ``problem``."""
    key = ["file_id", "number"]
    fragments = lines.filter("not is_whole")
    sizes = fragments.groupBy(key).agg(F.sum(octet_length("text") + 1).alias("size"))
    oversized = materialize(
        sizes.filter(col("size") > WHOLE_FILE_BYTES + 1).select(key)
    )
    sorted_lines = sort_array(collect_list(struct("block", "place", "text")))["text"]
    valid_groups = fragments.join(oversized, key, "left_anti").groupBy(key)
    assembled = materialize(
        valid_groups.agg(array_join(sorted_lines, "\n").alias("text"))
    )

    records = lines.filter("is_whole").select(*key, "text").union(assembled)
    problem = format_string("record %d is too long", "number").alias("problem")
    return records.select(
        *key, ltrim("text", lit(" \t\r")).alias("record")
    ).unionByName(oversized.select(*key, problem), allowMissingColumns=True)


def _grid_columns(
    row_number: Column, is_header: Column, problem: Column
) -> list[Column]:
    """Build the grid schema columns for rows with a ``header`` and raw ``record`` text."""
    return [
        row_number.alias("row_number"),
        is_header.alias("is_header"),
        col("header"),
        _parse_fields(col("record")).alias("cells"),
        lit(None).cast("string").alias("kinds"),
        lit(False).alias("dates_from_1904"),
        problem.cast("string").alias("problem"),
    ]


def _parse_fields(record: Column) -> Column:
    def unquote(raw: Column) -> Column:
        field = rtrim(raw, lit(" \t\r"))
        inner = substr(field, lit(2), length(field) - 2)
        is_quoted = raw.startswith('"') & field.endswith('"')
        return when(is_quoted, F.replace(inner, lit('""'), lit('"'))).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",{_FIELD}"), 1)
    values = transform(raw_fields, unquote)
    return transform(values, lambda value: when(~value.isin(*NULL_FIELDS), value))
