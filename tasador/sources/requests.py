"""Scoring-request readers over a table of uploaded files.

Input: one row per file with ``file_path`` and ``content`` (the whole file text), such as
the ``request_files`` table or ``read_request_folder`` over a folder of files. Output:
one row per request record or per failure, ``(source, position, record, error)``, where
``record`` maps each key to its value's compact JSON text (``"abc"`` quoted, numbers as
numbers, ``null``), so a missing key stays apart from a null value.

Every reader is a projection with ``split``/``posexplode``/JSON functions over the file
rows: no file is parsed by Python and nothing is collected. Files are independent, so
the work spreads over partitions of files; one failed file never stops the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.config import (
    MSG_CSV_MISSING_COLUMNS,
    MSG_CSV_OPEN_QUOTE,
    MSG_JSON_INVALID,
    MSG_JSON_LINE,
    MSG_JSON_LINE_REASON,
    MSG_JSON_UNSUPPORTED,
    MSG_MARKDOWN_BAD_BLOCK,
    MSG_MARKDOWN_NO_DATA,
    MSG_UNSUPPORTED_FILE,
    PLAIN_DECIMAL_REGEX,
    REQUEST_FIELDS,
)
from tasador.functions.expressions import WHITESPACE, computed

RECORD_TYPE = "map<string,string>"

# Line breaks as a text-mode file reader sees them.
LINE_BREAK = r"\r\n|\r|\n"
# Fenced Markdown code blocks: three backticks, an optional json tag in any case, the
# block text (lazily, across lines), and the closing backticks.
FENCED_BLOCK = r"(?is)```(?:json)?\s*(.*?)```"
# The brackets around a one-element JSON array, removed to get the element's JSON text.
ARRAY_BRACKETS = r"^\[|\]$"


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _escaped(pattern: str) -> str:
    """A regular expression as the body of a SQL string literal."""
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def _strip(col: str) -> str:
    return f"trim(BOTH {_sql_str(WHITESPACE)} FROM {col})"


def suffix_of(path: Column) -> Column:
    """Lower-cased file suffix after the last dot (empty when there is none)."""
    return F.lower(F.regexp_extract(path, r"\.([^./]*)$", 1))


def read_request_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read every file of a folder as one ``(file_path, content)`` row (UTF-8 text)."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("received_at"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


# --------------------------------------------------------------------------- JSON helpers

# Everything up to the next number outside strings, and the number. The parser rewrites numbers
# (154000.00 as 154000), so they are parsed as marked strings, and the marks are removed later.
NEXT_NUMBER = r'((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][-+.0-9eE]*+)'
MARKED_NUMBER = r'"\\u0001([-+.0-9eE]++)"'


def _marked_numbers(text_sql: str) -> str:
    """SQL: a JSON text in which every number is a string that starts with a mark."""
    return f"regexp_replace({text_sql}, '(?s){_escaped(NEXT_NUMBER)}', '$1\"{_escaped(chr(92) * 2)}u0001$2\"')"


def _object_array(text_sql: str) -> str:
    """SQL: ``array<variant>`` of a text that must be exactly one JSON value; null when it is not.

    The parser ignores what follows a value. Text that closes the brackets around it early does
    not also close the braces of an object around it, so both must parse."""
    return (
        f"CASE WHEN try_parse_json(concat('{{\"v\":', {text_sql}, '}}')) IS NOT NULL "
        f"THEN try_variant_get(try_parse_json(concat('[', {_marked_numbers(text_sql)}, ']')), '$', 'array<variant>') END"
    )


def _as_record(variant_sql: str) -> str:
    """SQL: key -> JSON text map of a variant object, numbers as written; null for any other value."""
    return (
        f"transform_values(try_variant_get({variant_sql}, '$', 'map<string,variant>'), "
        f"(k, v) -> regexp_replace(to_json(v), '{_escaped(MARKED_NUMBER)}', '$1'))"
    )


def _only_record(array_sql: str) -> str:
    """SQL: the record of a text whose ``_object_array`` holds exactly one JSON object, else null."""
    return f"CASE WHEN size({array_sql}) = 1 THEN {_as_record(f'element_at({array_sql}, 1)')} END"


# --------------------------------------------------------------------------- JSON Lines

def _jsonl_results(lines: DataFrame) -> DataFrame:
    """Records or line errors of ``(source, line, raw)`` rows (``line`` counts from 1)."""
    lines = computed(lines, {"text": F.expr(_strip("raw"))}).where(F.col("text") != "")
    lines = computed(lines, {"values": F.expr(_object_array("text"))})
    lines = computed(lines, {"record": F.expr(_only_record("values")).cast(RECORD_TYPE)})
    head, tail = MSG_JSON_LINE.split("{line}")
    error = F.when(
        F.col("record").isNull(),
        F.concat(F.lit(head), F.col("line").cast("string"), F.lit(tail + MSG_JSON_LINE_REASON)),
    )
    return lines.select(
        F.col("source"), F.col("line").cast("long").alias("line"), F.col("record"), error.cast("string").alias("error")
    )


def read_requests_jsonl(files: DataFrame) -> DataFrame:
    """One row per non-blank line of ``.jsonl`` files, keyed ``(source, line)``.

    Lines are numbered from 1, blank lines included in the numbering. A line that is not
    exactly one JSON object (truncated, trailing text, single quotes, bare NaN, repeated
    keys, or a non-object) gives an error naming its line number.
    """
    jsonl = files.where(suffix_of(F.col("file_path")) == "jsonl")
    lines = jsonl.select(
        F.col("file_path").alias("source"),
        F.posexplode(F.split(F.col("content"), LINE_BREAK)).alias("idx", "raw"),
    ).select("source", (F.col("idx") + 1).alias("line"), "raw")
    return _jsonl_results(lines)


# Split-level line counts above this many splits are joined with a shuffle, not broadcast.
SPLIT_TABLE_BROADCAST_LIMIT = 1_000_000


def read_jsonl_folder(spark: SparkSession, path: str) -> DataFrame:
    """``read_requests_jsonl`` over a folder of ``.jsonl`` files, read in splits.

    Large files are split across tasks instead of being held whole. Line numbers stay
    exact: lines are counted per ``(file, split start)``, running totals over that small
    table give each split's first line, and a row's line is that plus its position in the
    split (``monotonically_increasing_id`` is consecutive within a partition, and a split
    is contiguous in one partition).
    """
    raw = (
        spark.read.option("pathGlobFilter", "*.[jJ][sS][oO][nN][lL]")
        .option("recursiveFileLookup", True)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("source"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("raw"),
        )
    )
    raw = computed(raw, {"_row": F.col("_id")})
    splits = raw.groupBy("source", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "source", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    n_splits = offsets.count()
    side = F.broadcast(offsets) if n_splits <= SPLIT_TABLE_BROADCAST_LIMIT else offsets
    numbered = raw.join(side, on=["source", "_block"]).select(
        "source", (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line"), "raw"
    )
    return _jsonl_results(numbered)


# --------------------------------------------------------------------------- per-file results
#
# Each format below is a list of stages (columns computed once per file row) ending in a
# ``results`` column: the file's ``array<struct<position, record, error>>``. Stages run
# only for files of their format, so one scan of the files and one explode serve every
# format together.

RESULT_TYPE = f"array<struct<position:bigint,record:{RECORD_TYPE},error:string>>"
Stages = list[dict[str, str]]


def _error_result(message: str) -> str:
    """SQL: a one-element result array holding a file-level error at position 0."""
    return f"array(named_struct('position', 0L, 'record', CAST(NULL AS {RECORD_TYPE}), 'error', {_sql_str(message)}))"


def _record_results(records_sql: str) -> str:
    """SQL: numbered results of an array of records; a null record is a non-object value."""
    return (
        f"transform({records_sql}, (r, i) -> named_struct('position', CAST(i + 1 AS BIGINT), 'record', r, "
        f"'error', CASE WHEN r IS NULL THEN {_sql_str(MSG_JSON_UNSUPPORTED)} END))"
    )


def _json_stages(prefix: str = "j_") -> Stages:
    """JSON documents: JSON Lines if every non-blank line is an object starting with ``{``,
    otherwise one JSON value (object or array); anything else fails the file."""
    p = prefix
    return [
        {f"{p}text": _strip("content")},
        {f"{p}lines": f"filter(split({p}text, '{_escaped(LINE_BREAK)}'), l -> {_strip('l')} != '')"},
        {f"{p}parsed": f"transform({p}lines, l -> CASE WHEN startswith(l, '{{') THEN {_object_array('l')} END)"},
        {f"{p}line_records": f"transform({p}parsed, v -> {_only_record('v')})"},
        {f"{p}as_lines": f"forall({p}line_records, r -> r IS NOT NULL)"},
        {f"{p}values": f"CASE WHEN NOT {p}as_lines THEN {_object_array(f'{p}text')} END"},
        {f"{p}whole": f"CASE WHEN size({p}values) = 1 THEN element_at({p}values, 1) END"},
        {
            f"{p}object": f"try_variant_get({p}whole, '$', 'map<string,variant>') IS NOT NULL",
            f"{p}array": f"try_variant_get({p}whole, '$', 'array<variant>')",
        },
        {
            f"{p}records": (
                f"CASE WHEN {p}text = '' THEN array() "
                f"WHEN {p}as_lines THEN {p}line_records "
                f"WHEN {p}object THEN array({_as_record(f'{p}whole')}) "
                f"WHEN {p}array IS NOT NULL THEN transform({p}array, v -> {_as_record('v')}) END"
            ),
            f"{p}failure": (
                f"CASE WHEN {p}text = '' OR {p}as_lines OR {p}object OR {p}array IS NOT NULL THEN NULL "
                f"WHEN {p}whole IS NULL THEN {_sql_str(MSG_JSON_INVALID)} ELSE {_sql_str(MSG_JSON_UNSUPPORTED)} END"
            ),
        },
        {
            "results": (
                f"CASE WHEN {p}failure IS NOT NULL THEN {_error_result_dynamic(f'{p}failure')} "
                f"ELSE {_record_results(f'{p}records')} END"
            )
        },
    ]


def _error_result_dynamic(message_sql: str) -> str:
    return f"array(named_struct('position', 0L, 'record', CAST(NULL AS {RECORD_TYPE}), 'error', {message_sql}))"


# One CSV cell: a double-quoted field with doubled quotes inside (and what follows it), or text that
# does not start with a quote; quotes further inside such text are plain characters. Possessive, so
# that long cells need no stack.
QUOTED = r'"(?:[^"]++|"")*+"'
CSV_CELL = rf'(?:{QUOTED}[^,\r\n]*+|(?!")[^,\r\n]*+)'
# One CSV record: line breaks inside quotes belong to it.
CSV_RECORD = rf"{CSV_CELL}(?:,{CSV_CELL})*+"
# The cells of one record; it gets a leading comma so that no match is empty.
CSV_FIELD = rf',({QUOTED}[^,]*+|[^,]*+)'
# Any cell with its separator; the group holds one whose quote is never closed.
OPEN_CELL = rf'(?:^|[,\r\n])(?:{CSV_CELL}|("(?:[^"]++|"")*+)$)'


def _csv_cells(line_sql: str) -> str:
    """SQL: the unquoted cells of one CSV line."""
    parts = _escaped(r'(?s)^"((?:[^"]++|"")*+)"(.*)$')
    return (
        f"transform(regexp_extract_all(concat(',', {line_sql}), '{_escaped(CSV_FIELD)}', 1), "
        f"c -> CASE WHEN startswith(c, '\"') THEN concat(replace(regexp_extract(c, '{parts}', 1), '\"\"', '\"'), "
        f"regexp_extract(c, '{parts}', 2)) ELSE c END)"
    )


def _keep_last_map(keys_sql: str, values_sql: str) -> str:
    """SQL: a map from two arrays where a repeated key keeps its last value."""
    return (
        f"map_from_entries(transform(filter("
        f"transform({keys_sql}, (k, i) -> named_struct('k', k, 'v', try_element_at({values_sql}, i + 1), 'i', i)), "
        f"e -> NOT exists(slice({keys_sql}, e.i + 2, size({keys_sql})), x -> x = e.k)), "
        f"e -> named_struct('k', e.k, 'v', e.v)))"
    )


def _json_string(value_sql: str) -> str:
    """SQL: the compact JSON text of a string value."""
    return f"regexp_replace(to_json(array({value_sql})), '{_escaped(ARRAY_BRACKETS)}', '')"


def _json_number(text_sql: str) -> str:
    """SQL: a plain decimal as JSON writes it: no plus sign, no extra zeros in front, and a
    digit on both sides of the point."""
    for pattern, by in (("^[+]", ""), ("^(-?)0+(?=[0-9])", "$1"), ("^(-?)[.]", "$10."), ("[.](?=$|[eE])", "")):
        text_sql = f"regexp_replace({text_sql}, '{pattern}', '{by}')"
    return text_sql


def _csv_stages(prefix: str = "c_") -> Stages:
    """CSV: header line, the eight canonical columns required by name, one record per
    data row with plain decimals as numbers, other cells as strings and empty cells NaN."""
    p = prefix
    missing = "array_compact(array(" + ", ".join(
        f"CASE WHEN NOT array_contains({p}header, '{f}') THEN '{f}' END" for f in REQUEST_FIELDS
    ) + "))"
    regex = _escaped(PLAIN_DECIMAL_REGEX)
    cell = "try_element_at(cells, i + 1)"
    json_cells = (
        f"transform({p}header, (h, i) -> CASE "
        f"WHEN {cell} IS NULL OR {_strip(cell)} = '' THEN 'NaN' "
        f"WHEN {_strip(cell)} RLIKE '{regex}' THEN {_json_number(_strip(cell))} "
        f"ELSE {_json_string(cell)} END)"
    )
    return [
        {f"{p}lines": f"filter(regexp_extract_all(content, '{_escaped(CSV_RECORD)}', 0), l -> {_strip('l')} != '')"},
        {f"{p}header": f"CASE WHEN size({p}lines) > 0 THEN {_csv_cells(f'element_at({p}lines, 1)')} END"},
        {f"{p}missing": missing},
        {f"{p}rows": f"transform(slice({p}lines, 2, greatest(size({p}lines) - 1, 0)), l -> {_csv_cells('l')})"},
        {f"{p}values": f"transform({p}rows, cells -> {json_cells})"},
        {
            "results": (
                f"CASE WHEN exists(regexp_extract_all(content, '{_escaped(OPEN_CELL)}', 1), c -> c != '') "
                f"THEN {_error_result(MSG_CSV_OPEN_QUOTE)} WHEN size({p}lines) = 0 THEN array() "
                f"WHEN size({p}missing) > 0 THEN {_error_result_dynamic(f'concat({_sql_str(MSG_CSV_MISSING_COLUMNS)}, array_join({p}missing, {_sql_str(chr(44) + chr(32))}))')} "
                f"ELSE transform({p}values, (v, i) -> named_struct('position', CAST(i + 1 AS BIGINT), "
                f"'record', {_keep_last_map(f'{p}header', 'v')}, 'error', CAST(NULL AS STRING))) END"
            )
        },
    ]


def _markdown_stages(prefix: str = "m_", blocks: bool = True, tables: bool = True) -> Stages:
    """Markdown: records of fenced JSON blocks; when no block gives a record (and none
    fails), records of the pipe table; with neither, the no-data error."""
    p = prefix
    cells = f"filter(transform(split(l, '[|]'), c -> {_strip('c')}), c -> c != '')"
    stages: Stages = [
        {
            f"{p}blocks": (
                f"filter(transform(regexp_extract_all(content, '{_escaped(FENCED_BLOCK)}', 1), "
                f"b -> {_strip('b')}), b -> b != '')"
            )
        },
        {f"{p}values": f"transform({p}blocks, b -> {_object_array('b')})"},
        {
            f"{p}parsed": (
                f"transform({p}values, v -> CASE WHEN size(v) = 1 THEN CASE "
                "WHEN try_variant_get(element_at(v, 1), '$', 'map<string,variant>') IS NOT NULL "
                "THEN array(element_at(v, 1)) "
                "WHEN try_variant_get(element_at(v, 1), '$', 'array<variant>') IS NOT NULL "
                "THEN try_variant_get(element_at(v, 1), '$', 'array<variant>') "
                "ELSE array() END END)"
            )
        },
        {
            f"{p}failed": f"exists({p}parsed, x -> x IS NULL)",
            f"{p}items": f"CASE WHEN exists({p}parsed, x -> x IS NULL) THEN array() ELSE flatten({p}parsed) END",
        },
        {f"{p}records": f"transform({p}items, it -> {_as_record('it')})"},
        {
            f"{p}table": (
                f"CASE WHEN NOT {p}failed AND size({p}items) = 0 THEN filter(split(content, '{_escaped(LINE_BREAK)}'), "
                f"l -> contains(l, '|') AND NOT startswith({_strip('l')}, '#')) ELSE array() END"
            )
        },
        {
            f"{p}header": (
                f"CASE WHEN size({p}table) > 0 THEN filter(transform(split(try_element_at({p}table, 1), '[|]'), "
                f"c -> {_strip('c')}), c -> c != '') ELSE array() END"
            )
        },
        {
            f"{p}body": (
                f"filter(transform(slice({p}table, 3, greatest(size({p}table) - 2, 0)), l -> {cells}), "
                f"r -> size(r) = size({p}header) AND size({p}header) > 0)"
            )
        },
    ]
    quoted = f"transform(r, c -> {_json_string('c')})"
    block_results = (
        f"WHEN {p}failed THEN {_error_result(MSG_MARKDOWN_BAD_BLOCK)} "
        f"WHEN size({p}items) > 0 THEN {_record_results(f'{p}records')} "
    )
    table_results = (
        f"WHEN size({p}body) > 0 THEN transform({p}body, (r, i) -> named_struct('position', CAST(i + 1 AS BIGINT), "
        f"'record', {_keep_last_map(f'{p}header', quoted)}, 'error', CAST(NULL AS STRING))) "
        f"ELSE {_error_result(MSG_MARKDOWN_NO_DATA)} "
    )
    if blocks and tables:
        results = f"CASE {block_results}{table_results}END"
    elif blocks:
        results = f"CASE {block_results}ELSE array() END"
    else:
        results = f"CASE WHEN {p}failed OR size({p}items) > 0 THEN array() {table_results}END"
    stages.append({"results": results})
    return stages


FORMATS = {
    "json": ("json", "jsonl"),
    "csv": ("csv",),
    "markdown": ("md", "markdown"),
}


def _apply(files: DataFrame, plan: list[tuple[tuple[str, ...], Stages]], other_error: str | None) -> DataFrame:
    """Run per-format stages on the files of their suffixes and explode the results once.

    ``plan`` pairs suffixes with stages; files of other suffixes get ``other_error`` at
    position 0, or no rows when it is None.
    """
    df = files.select(F.col("file_path").alias("source"), "content").withColumn(
        "_suffix", suffix_of(F.col("source"))
    )
    known = [s for suffixes, _ in plan for s in suffixes]
    if other_error is None:
        df = df.where(F.col("_suffix").isin(known))
    depth = max(len(stages) for _, stages in plan)
    finals = []
    for level in range(depth):
        columns: dict[str, Column] = {}
        for n, (suffixes, stages) in enumerate(plan):
            if level >= len(stages):
                continue
            guard = F.col("_suffix").isin(list(suffixes))
            for name, sql in stages[level].items():
                if name == "results":
                    name = f"_results_{n}"
                    finals.append((suffixes, name))
                columns[name] = F.when(guard, F.expr(sql))
        df = computed(df, columns)
    results = F.lit(None).cast(RESULT_TYPE)
    fallback = F.expr(_error_result(other_error)) if other_error is not None else F.expr(
        f"CAST(array() AS {RESULT_TYPE})")
    chain = None
    for suffixes, name in finals:
        cond = F.col("_suffix").isin(list(suffixes))
        chain = F.when(cond, F.col(name).cast(RESULT_TYPE)) if chain is None else chain.when(
            cond, F.col(name).cast(RESULT_TYPE))
    results = chain.otherwise(fallback) if chain is not None else fallback
    exploded = df.select("source", F.inline(results))
    return exploded.select(
        "source",
        F.col("position").cast("long").alias("position"),
        F.col("record").cast(RECORD_TYPE).alias("record"),
        F.col("error").cast("string").alias("error"),
    )


def read_requests_json(files: DataFrame, suffixes: tuple[str, ...] = ("json", "jsonl")) -> DataFrame:
    """Expand JSON request documents (JSON Lines, one object or an array) into records.

    The text is stripped; empty text gives no rows. If every non-blank line starts with
    ``{`` and is one JSON object, each line is a record. Otherwise the whole text must be
    one JSON value: an object gives one record, an array its elements (a non-object
    element gives an error row at its position). Any other value or a parse failure gives
    one error row for the file at position 0.
    """
    return _apply(files, [(suffixes, _json_stages())], None)


def read_requests_csv(files: DataFrame) -> DataFrame:
    """One record per data row of ``.csv`` files; all eight canonical columns are required.

    Cells that are plain decimal numbers become JSON numbers, other cells quoted strings,
    empty cells ``NaN``. A file that lacks a canonical column gives one error row at
    position 0 naming every missing column.
    """
    return _apply(files, [(FORMATS["csv"], _csv_stages())], None)


def extract_markdown_json(files: DataFrame) -> DataFrame:
    """Records from fenced JSON blocks of ``.md``/``.markdown`` files.

    Objects give one record, arrays their elements, scalars and empty blocks nothing. A
    block that is not JSON fails the document: one error row at position 0 and nothing
    else. Documents without records give no rows.
    """
    return _apply(files, [(FORMATS["markdown"], _markdown_stages(tables=False))], None)


def extract_markdown_tables(files: DataFrame) -> DataFrame:
    """Records from pipe tables of Markdown documents that have no JSON block records.

    All lines containing ``|`` that do not start with ``#`` form one table; the first gives
    the headers, the second is skipped, and each later line with as many non-empty cells
    as headers is a record of quoted strings. No record gives the no-data error.
    """
    return _apply(files, [(FORMATS["markdown"], _markdown_stages(blocks=False))], None)


def read_requests_markdown(files: DataFrame) -> DataFrame:
    """JSON block rows when a document gives any; otherwise its pipe-table rows or the
    no-data error. Every Markdown document gives at least one row."""
    return _apply(files, [(FORMATS["markdown"], _markdown_stages())], None)


def read_requests(files: DataFrame) -> DataFrame:
    """All request records of a set of files, the reader chosen by lower-cased suffix.

    ``json``/``jsonl`` use the JSON document reader (so one broken line fails a ``.jsonl``
    file here), ``csv`` the CSV reader, ``md``/``markdown`` the Markdown reader; any other
    suffix gives one unsupported-format error row at position 0. The files are scanned
    once and each file's rows come from one explode.
    """
    plan = [
        (FORMATS["json"], _json_stages()),
        (FORMATS["csv"], _csv_stages()),
        (FORMATS["markdown"], _markdown_stages()),
    ]
    return _apply(files, plan, MSG_UNSUPPORTED_FILE)
