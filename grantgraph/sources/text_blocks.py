"""Read TSV files of any size once and parse them in parallel.

Gzip files and files with multiline fields are not splittable, so Spark's CSV source parses each in a single task and
repeats that work for every action. Here that task only decompresses the file and stages its lines as Parquet blocks.

A block alone does not show whether it starts inside a quoted field. Each line is therefore evaluated for both starting
states, giving a quote state transition. The transitions are composed within each block, then across a file's blocks.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from grantgraph.operators.lineage import store
from grantgraph.operators.skew import SizedTable, lookup_join
from grantgraph.sources.folders import new_scratch_folder

BLOCK_LINES = 250_000

# A field is quoted only if it starts with a quote. Anything after the closing quote is literal text.
_QUOTED = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"|(?!"))[^\t]*+'
_OTHER_FIELDS = rf"(?:\t{_FIELD})*+\z"
# Whether a line ends inside a quoted field, for each possible starting state.
_QUOTE_TRANSITION_EXPRS = (
    f"""contains(text, '"') AND text NOT RLIKE r'\\A{_FIELD}{_OTHER_FIELDS}' AS from_outside""",
    f"""NOT contains(text, '"') OR text NOT RLIKE r'\\A{_QUOTED}"[^\\t]*+{_OTHER_FIELDS}' AS from_inside""",
)
_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def read_split_tsv(
    spark: SparkSession, path: str, block_lines: int = BLOCK_LINES
) -> tuple[list[str], DataFrame]:
    """Return the header and records of a TSV file or folder of part files from any tool, optionally compressed.

    Records have positional string columns (``c0``, ``c1``, ...), so no header name needs special handling, and a
    ``load_order`` that sorts by part file and line. Empty fields become null and ``""`` becomes an empty string. Lines
    may end in LF or CRLF, and empty lines are skipped. The job fails on mismatched headers, a record whose field count
    differs from the header's, or an unclosed quote.
    """
    records = _read_raw_lines(spark, path, block_lines)
    if (
        not records.selectExpr(*_QUOTE_TRANSITION_EXPRS)
        .filter("from_outside")
        .isEmpty()
    ):
        records = store(_merge_multiline_records(records, block_lines))
    records = records.filter(r"text NOT IN ('', '\r')")
    header_lines = SizedTable.of(
        records.filter("split = 0").groupBy("part").agg(F.min("line").alias("line"))
    )

    headers = _with_fields(header_lines.join_to(records, ["part", "line"], "left_semi"))
    headers = (
        headers.selectExpr(
            f"transform(fields, field -> coalesce({_unquote_field_expr('field')}, ''))"
        )
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise ValueError(f"The parts of {path} differ in their header")
    header = headers[0][0] if headers else []

    error_expr = f"raise_error(concat('A record of ', part, ' does not have the {len(header)} fields of its header'))"
    rows = _with_fields(
        header_lines.join_to(records, ["part", "line"], "left_anti")
    ).selectExpr(
        f"if(size(fields) = {len(header)}, fields, {error_expr}) AS fields",
        "struct(length(part) AS digits, part, split, line) AS load_order",
    )
    return header, rows.selectExpr(
        *(f"{_unquote_field_expr(f'fields[{n}]')} AS c{n}" for n in range(len(header))),
        "load_order",
    )


def with_running_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the ``from_outside`` and ``from_inside`` quote state transitions cumulatively over ``window``.

    Each column says whether a row ends inside quotes for that starting state. A transition preserves, toggles or resets
    the state, so the running state follows from the last reset and the parity of the toggles since then.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_toggles = transitions.withColumn(
        "swaps",
        F.count_if(F.expr("from_outside AND NOT from_inside")).over(running_window),
    )
    last_reset = F.last(
        F.expr("if(from_outside = from_inside, int(from_outside) + swaps, NULL)"),
        ignorenulls=True,
    )
    states = {
        name: F.expr(f"(coalesce(setting, {n}) + swaps) % 2 = 1")
        for n, name in enumerate(_QUOTE_STATE_COLUMNS)
    }
    return (
        with_toggles.withColumn("setting", last_reset.over(running_window))
        .withColumns(states)
        .drop("swaps", "setting")
    )


def _read_raw_lines(spark: SparkSession, path: str, block_lines: int) -> DataFrame:
    """Stage and return each line's ``text``. Order within a ``part`` is given by ``split`` offset, then ``line``."""
    position_exprs = (
        "_metadata.file_name AS part",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() line",
    )
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        *position_exprs, "value text"
    )
    folder = new_scratch_folder(spark, "lines")
    lines.write.option("maxRecordsPerFile", block_lines).parquet(folder)
    return spark.read.schema(lines.schema).parquet(folder)


def _merge_multiline_records(lines: DataFrame, block_lines: int) -> DataFrame:
    """Merge lines into one row per record, keeping the position of the record's first line.

    A chunk (the ``piece`` column) holds the records that start in the same block.
    """
    lines = lines.selectExpr(
        "*",
        f"struct(split, line DIV {block_lines} AS number) AS block",
        *_QUOTE_TRANSITION_EXPRS,
    )
    chunks = lookup_join(lines, _find_record_boundaries(lines), ["part", "block"])
    chunks = chunks.withColumn("piece", F.expr("if(line > cut, block, earlier_piece)"))

    chunk_window = Window.partitionBy("part", "piece").orderBy("split", "line")
    record_index = F.count_if(~F.col("from_outside")).over(
        chunk_window.rowsBetween(*_PRECEDING_ROWS)
    )
    records = (
        with_running_quote_state(chunks, chunk_window)
        .withColumn("record", record_index)
        .groupBy("part", "piece", "record")
        .agg(F.expr("sort_array(collect_list(struct(split, line, text))) AS own"))
    )
    return records.selectExpr(
        "part",
        "own[0].split split",
        "own[0].line line",
        r"array_join(own.text, '\n') AS text",
    )


def _find_record_boundaries(lines: DataFrame) -> DataFrame:
    """For each block, return the line after which its chunk starts, if any, and the chunk of the preceding lines."""
    blocks = (
        with_running_quote_state(
            lines, Window.partitionBy("part", "block").orderBy("line")
        )
        .groupBy("part", "block")
        .agg(
            *(F.max_by(name, "line").alias(name) for name in _QUOTE_STATE_COLUMNS),
            F.expr("min(if(from_inside, NULL, line)) exit"),
        )
    )
    file_window = Window.partitionBy("part").orderBy("block")
    is_unclosed = F.col("from_outside") & F.lead("block").over(file_window).isNull()
    boundary = (
        F.when(
            is_unclosed,
            F.raise_error(F.concat(F.lit("A quote is never closed in "), "part")),
        )
        .when(F.lag("from_outside").over(file_window), F.col("exit"))
        .otherwise(-1)
    )
    prev_chunk = F.last(F.expr("if(cut IS NULL, NULL, block)"), ignorenulls=True).over(
        file_window.rowsBetween(*_PRECEDING_ROWS)
    )
    boundaries = with_running_quote_state(blocks, file_window).withColumn(
        "cut", boundary
    )
    return boundaries.select("part", "block", "cut", prev_chunk.alias("earlier_piece"))


def _with_fields(records: DataFrame) -> DataFrame:
    """Split each record into an array of raw ``fields``, leaving quotes in place."""
    stripped = records.withColumn(
        "text", F.expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)")
    )
    quoted_split_expr = rf"regexp_extract_all(concat('\t', text), r'\t({_FIELD})')"
    return stripped.withColumn(
        "fields",
        F.expr(rf"""if(contains(text, '"'), {quoted_split_expr}, split(text, '\t'))"""),
    )


def _unquote_field_expr(field: str) -> str:
    content, suffix = (
        f"""regexp_extract({field}, r'(?s)"({_QUOTED})"(.*)', {group})"""
        for group in (1, 2)
    )
    return f"""if(startswith({field}, '"'), replace({content}, '""', '"') || {suffix}, if({field} = '', NULL, {field}))"""
