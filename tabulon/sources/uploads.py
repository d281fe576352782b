"""Raw uploaded lines -> typed records.

An upload arrives as rows ``(line_id, session_id, file_name, line_no, line, received_at)``,
one per delivered line; a line may be delivered more than once. Everything here is a
DataFrame transformation keyed by ``(session_id, line_no)``: a file is never gathered into
one row, one task or the driver, so one upload holding a large share of all lines still
spreads over many tasks. Per-file facts (header, validity of a JSON array) are small
per-session aggregates joined back to the lines.

Parsing is JVM side: CSV fields are split with a quote-aware regular expression, JSON is
parsed into a variant with ``try_parse_json`` and typed with ``schema_of_variant``.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.ranking import with_running_total
from tabulon.operators.history import json_key

# File extensions the service accepts (lower case).
SUPPORTED_FORMATS = ("csv", "json", "jsonl", "parquet", "feather", "zip", "xlsx", "xls")
# Field texts read as missing values (pandas' default markers).
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>", "-NaN")

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
BOOL_PATTERN = r"^(?i)(true|false)$"
# one CSV field after a separator: a double-quoted field ("" escapes a quote) or plain text
CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'
BOM = "\ufeff"

NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def file_format(file_name: Column) -> Column:
    """Text after the last dot of the file name, lower-cased ('' without a dot)."""
    return F.lower(F.regexp_extract(file_name, r"\.([^./\\]*)$", 1))


def distinct_lines(file_lines: DataFrame) -> DataFrame:
    """One row per (session_id, line_no): repeat deliveries merged, trailing CR dropped.

    A map-side combined aggregate: a line delivered many times is reduced in each task.
    """
    return file_lines.groupBy("session_id", "line_no").agg(
        F.min("file_name").alias("file_name"),
        F.regexp_replace(F.min("line"), "\r$", "").alias("line"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def manifest(file_lines: DataFrame) -> DataFrame:
    """One row per session: file_name, format, accepted, n_lines, n_repeats, first/last arrival."""
    # file_name is one per session, so it can be a grouping key: every aggregate buffer is
    # fixed-width and both steps run as hash aggregates with a map-side partial step. Lines are told apart
    # by a bit each, 64 lines to a row, as lines of a file mostly arrive together; lines without a number count as one
    bit = F.expr("shiftleft(1L, CAST(pmod(line_no, 64) AS int))")
    per_block = file_lines.groupBy("session_id", "file_name", F.shiftright("line_no", 6).alias("block")).agg(
        F.bit_or(bit).alias("lines"), F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")
    )
    n_lines = F.sum(F.coalesce(F.bit_count("lines"), F.lit(1)))
    return per_block.groupBy("session_id", "file_name").agg(
        n_lines.cast("bigint").alias("n_lines"),
        (F.sum("deliveries") - n_lines).cast("bigint").alias("n_repeats"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    ).select(
        "session_id", "file_name", file_format(F.col("file_name")).alias("format"),
        file_format(F.col("file_name")).isin(*SUPPORTED_FORMATS).alias("accepted"),
        "n_lines", "n_repeats", "first_received", "last_received",
    )


def lines_of_format(file_lines: DataFrame, fmt: str) -> DataFrame:
    """The distinct lines of the files of one format; other files are left out before any shuffle."""
    return distinct_lines(file_lines.where(file_format(F.col("file_name")) == fmt))


def uploaded_files(file_lines: DataFrame) -> DataFrame:
    """One row per session: session_id, file_name, format."""
    named = file_lines.select("session_id", "file_name").distinct()
    return named.withColumn("format", file_format(F.col("file_name")))


# ------------------------------------------------------------------ CSV


def csv_fields(line: Column) -> Column:
    """Raw fields of a CSV line (quotes still on); a line without quotes is simply cut at its commas."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Outer double quotes removed and doubled quotes undone (literal operations, no regex)."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_value(field: Column) -> Column:
    """Unquoted field text, NULL for a missing-value marker."""
    v = unquote(field)
    return F.when(v.isin(*NULL_MARKERS), F.lit(None).cast("string")).otherwise(v)


def csv_headers(lines: DataFrame) -> DataFrame:
    """Header of every CSV session: its first line, BOM removed, split and unquoted."""
    first = lines.groupBy("session_id").agg(F.min_by("line", "line_no").alias("header"), F.min("line_no").alias("header_no"))
    no_bom = F.regexp_replace(F.col("header"), "^" + BOM, "")
    return first.select("session_id", "header_no", F.transform(csv_fields(no_bom), unquote).alias("columns"))


def _typed(raw: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, is-bad) for a CSV field text (already NULL for markers)."""
    if kind == "bigint":
        bad = raw.isNotNull() & (~raw.rlike(INT_PATTERN) | raw.try_cast("bigint").isNull())
        return raw.try_cast("bigint"), bad
    if kind == "double":
        bad = raw.isNotNull() & ~raw.rlike(DECIMAL_PATTERN)
        return raw.try_cast("double"), bad
    return raw, F.lit(False)


def parse_csv(lines: DataFrame, schema: list[tuple[str, str]], headers: DataFrame | None = None) -> DataFrame:
    """Parse CSV record lines against their file header.

    Returns every non-header line with ``valid``, ``reason`` (``field_count`` or
    ``bad_value``) and the typed record columns matched by header name. The work is staged
    in projections (raw field, unquoted text, missing markers, typed value), each reading
    the previous stage's columns, so every field is extracted once per line and the
    generated code stays small.
    """
    hdr = headers if headers is not None else csv_headers(lines)
    body = lines.join(hdr, "session_id").where(F.col("line_no") != F.col("header_no"))
    keep = ["session_id", "line_no", "line"]
    staged = body.select(*keep, "columns", csv_fields(F.col("line")).alias("_fields"))
    raw = [
        F.try_element_at(F.col("_fields"), F.nullif(F.array_position(F.col("columns"), F.lit(name)), F.lit(0)).cast("int")).alias(f"_r{i}")
        for i, (name, _) in enumerate(schema)
    ]
    staged = staged.select(*keep, (F.size("_fields") == F.size("columns")).alias("_count_ok"), *raw)
    staged = staged.select(*keep, "_count_ok", *[unquote(F.col(f"_r{i}")).alias(f"_u{i}") for i in range(len(schema))])
    staged = staged.select(
        *keep, "_count_ok",
        *[F.when(F.col(f"_u{i}").isin(*NULL_MARKERS), F.lit(None).cast("string")).otherwise(F.col(f"_u{i}")).alias(f"_v{i}") for i in range(len(schema))],
    )
    typed, bads = [], []
    for i, (name, kind) in enumerate(schema):
        value, bad = _typed(F.col(f"_v{i}"), kind)
        typed.append(value.alias(name))
        bads.append(bad.alias(f"_b{i}"))
    staged = staged.select(*keep, "_count_ok", *typed, *bads)
    any_bad = F.lit(False)
    for i in range(len(schema)):
        any_bad = any_bad | F.col(f"_b{i}")
    reason = F.when(~F.col("_count_ok"), F.lit("field_count")).when(any_bad, F.lit("bad_value"))
    return staged.select(*keep, reason.alias("reason"), *[name for name, _ in schema]).withColumn("valid", F.col("reason").isNull())


def infer_csv_types(lines: DataFrame) -> DataFrame:
    """Whole-column type of each header column: bigint, then double, then boolean, else string.

    Only lines with the header's field count take part; a column without values is double.
    One exploded (session, position, value) aggregate, combined map-side.
    """
    hdr = csv_headers(lines)
    body = lines.join(hdr, "session_id").where(F.col("line_no") != F.col("header_no"))
    fields = csv_fields(F.col("line"))
    rows = body.select("session_id", "columns", fields.alias("fields")).where(F.size("fields") == F.size("columns"))
    vals = rows.select("session_id", F.posexplode("fields").alias("p", "raw")).select(
        "session_id", (F.col("p") + 1).alias("position"), field_value(F.col("raw")).alias("v")
    )
    stats = vals.groupBy("session_id", "position").agg(
        F.count("v").alias("n"),
        F.count_if(F.col("v").isNotNull() & ~F.col("v").rlike(INT_PATTERN)).alias("not_int"),
        F.count_if(F.col("v").isNotNull() & ~F.col("v").rlike(DECIMAL_PATTERN)).alias("not_dec"),
        F.count_if(F.col("v").isNotNull() & ~F.col("v").rlike(BOOL_PATTERN)).alias("not_bool"),
    )
    cols = hdr.select("session_id", F.posexplode("columns").alias("p", "column_name")).select(
        "session_id", (F.col("p") + 1).alias("position"), "column_name"
    )
    inferred = (
        F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, "double")
        .when(F.col("not_int") == 0, "bigint")
        .when(F.col("not_dec") == 0, "double")
        .when(F.col("not_bool") == 0, "boolean")
        .otherwise("string")
    )
    return cols.join(stats, ["session_id", "position"], "left").select(
        "session_id", F.col("position").cast("int"), "column_name", inferred.alias("inferred_type")
    )


# ------------------------------------------------------------------ JSON


def _json_typed(item: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, is-bad) of one JSON value given as a variant (NULL when absent)."""
    t = F.schema_of_variant(item)
    is_null = item.isNull() | (t == "VOID")
    number = t.rlike(NUMERIC_VARIANT)
    if kind == "double":
        return F.when(number, F.try_variant_get(item, "$", "double")), ~is_null & ~number
    if kind == "bigint":
        as_long = F.try_variant_get(item, "$", "bigint")
        integral = number & as_long.isNotNull() & (as_long.cast("double") == F.try_variant_get(item, "$", "double"))
        return F.when(integral, as_long), ~is_null & ~integral
    is_text = t == "STRING"
    return F.when(is_text, F.try_variant_get(item, "$", "string")), ~is_null & ~is_text


def typed_json_columns(df: DataFrame, obj: str, schema: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    """Typed record columns and ``_bad`` from a variant column ``obj`` holding one object.

    Staged: each key's value is extracted once into its own column, then typed.
    """
    items = df.select(*keep, *[F.try_variant_get(F.col(obj), json_key(name), "variant").alias(f"_i{i}") for i, (name, _) in enumerate(schema)])
    typed, any_bad = [], F.lit(False)
    for i, (name, kind) in enumerate(schema):
        value, bad = _json_typed(F.col(f"_i{i}"), kind)
        typed.append(value.alias(name))
        any_bad = any_bad | F.coalesce(bad, F.lit(False))
    return items.select(*keep, *typed, any_bad.alias("_bad"))


def parse_jsonl(lines: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Every JSON Lines line with ``valid``, ``reason`` (``bad_json``/``bad_value``) and the typed columns."""
    keep = ["session_id", "line_no", "line"]
    parsed = lines.select(*keep, F.try_parse_json(F.col("line")).alias("_v"))
    parsed = parsed.select(*keep, F.when(F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)), F.col("_v")).alias("_obj"))
    typed = typed_json_columns(parsed, "_obj", schema, [*keep, "_obj"])
    reason = F.when(F.col("_obj").isNull(), F.lit("bad_json")).when(F.col("_bad"), F.lit("bad_value"))
    return typed.select(*keep, reason.alias("reason"), *[name for name, _ in schema]).withColumn("valid", F.col("reason").isNull())


# a JSON string, which never spans lines, or a mark of the structure
_JSON_MARKS = re.compile(r'"(?:[^"\\]|\\.)*"?|[\[\]{},]')


def _cut_at_elements(line: str, depth: int) -> list[str]:
    """Cuts a line at the brackets around the outermost value and at the commas between its elements.

    ``depth`` counts the brackets open before the line. Each piece begins with the character it was
    cut at; the first one begins with a space, as it continues the line before.
    """
    pieces, start, mark = [], 0, " "
    for found in _JSON_MARKS.finditer(line):
        sign = found[0]
        if sign in ("[", "{"):
            depth += 1
            outer = depth <= 1
        elif sign in ("]", "}"):
            depth -= 1
            outer = depth <= 0
        else:
            outer = sign == "," and depth <= 1
        if outer:
            pieces.append(mark + line[start : found.start()])
            start, mark = found.end(), sign
    return [*pieces, mark + line[start:]]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _element_pieces(lines: pd.Series, depths: pd.Series) -> pd.Series:
    return pd.Series([_cut_at_elements(line, depth) for line, depth in zip(lines, depths)], dtype=object)


def parse_json_arrays(lines: DataFrame, schema: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Elements of JSON-array files, laid out over lines in any way.

    The brackets open before each line are a running total over the file; with it every line is cut
    at the commas between elements, and the pieces of an element, from one line or many, are put together
    and parsed by themselves. A file is accepted when these pieces make up one array of objects,
    otherwise the whole file is rejected. Returns ``(elements, file_status)``: elements carry
    ``element_index`` (0-based position in the array) and the typed columns, only for well-typed elements of
    accepted files; file_status has one row per session with ``accepted``.
    """
    bare = F.regexp_replace(F.regexp_replace("line", r"\\.", ""), '"[^"]*"?', "")
    opened = F.length(bare) - F.length(F.translate(bare, "[{", ""))
    closed = F.length(bare) - F.length(F.translate(bare, "]}", ""))
    counted = lines.select("session_id", "line_no", "line", (opened - closed).alias("change"))
    deep = with_running_total(counted, ["session_id"], "line_no", "change", "depth")
    cut = deep.select("session_id", "line_no", _element_pieces("line", "depth").alias("pieces")).withColumn("cuts", F.size("pieces") - 1)
    placed = with_running_total(cut, ["session_id"], "line_no", "cuts", "before")
    pieces = placed.select("session_id", "line_no", "before", F.posexplode("pieces").alias("k", "piece")).select(
        "session_id", "line_no", (F.col("before") + F.col("k")).alias("cut"), F.left("piece", F.lit(1)).alias("mark"), F.expr("substring(piece, 2)").alias("text")
    )
    # piece 0 lies before the array, piece 1 begins with its bracket, the last one lies behind it
    blank = ~F.col("text").rlike(r"[^ \t\r\n]")
    is_cut = F.col("mark") != " "
    frames = pieces.groupBy("session_id").agg(
        F.coalesce(F.bool_and(F.when(is_cut, F.when(F.col("cut") == 1, F.col("mark") == "[").otherwise(F.col("mark").isin(",", "]")))), F.lit(False)).alias("marks_ok"),
        F.count_if(F.col("mark") == "]").alias("ends"),
        F.max(F.when(F.col("mark") == "]", F.col("cut"))).alias("end"),
        F.max("cut").alias("last"),
        F.max(F.when(~blank, F.col("cut"))).alias("last_text"),
        F.min(F.when(~blank, F.col("cut"))).alias("first_text"),
    )
    framed = F.col("marks_ok") & (F.col("ends") == 1) & (F.col("end") == F.col("last"))
    empty = F.col("last_text").isNull() & (F.col("last") == 2)
    outside = (F.col("first_text") < 1) | (F.col("last_text") >= F.col("last"))
    frames = frames.select("session_id", F.coalesce(framed & (empty | ~outside), F.lit(False)).alias("framed"), empty.alias("empty"), "end").checkpoint(eager=True)
    whole = (
        pieces.join(frames.where("framed AND NOT empty").select("session_id", "end"), "session_id")
        .where("cut > 0 AND cut < end")
        .groupBy("session_id", "cut")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
        .select("session_id", (F.col("cut") - 1).alias("element_index"), F.array_join("parts.text", "\n").alias("text"))
    )
    # in brackets of its own, so that text behind an object is an error too
    parsed = whole.select("session_id", "element_index", F.when(F.col("text").rlike(r"^[ \t\r\n]*\{"), F.try_parse_json(F.concat(F.lit("["), "text", F.lit("]")))).alias("array"))
    items = parsed.select("session_id", "element_index", F.try_variant_get("array", "$[0]", "variant").alias("item")).checkpoint(eager=True)
    broken = items.where(F.col("item").isNull()).select("session_id").distinct().withColumn("broken", F.lit(True))
    status = frames.join(broken, "session_id", "left").select("session_id", (F.col("framed") & F.col("broken").isNull()).alias("accepted"))
    typed = typed_json_columns(items.join(broken, "session_id", "left_anti"), "item", schema, ["session_id", "element_index"])
    return typed.where(~F.col("_bad")).drop("_bad"), status
