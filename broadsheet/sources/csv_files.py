"""CSV I/O for large folders with a shared schema and for delivered files with per-file schemas.

Spark's CSV reader applies one header to a whole folder, which suits the first case. Delivered files
are instead split into records and fields with regular expressions, so that each file is parsed
against its own header without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    get,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    nanvl,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

from broadsheet.frames import materialize
from broadsheet.functions.numeric import finite
from broadsheet.operators.relational import lookup, ordered_list
from broadsheet.schemas import to_ddl
from broadsheet.sources.dataset import MissingInputError
from broadsheet.sources.folders import Folder
from broadsheet.sources.output import Table

# Follow RFC 4180: escape quotes by doubling them and preserve whitespace.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_BYTE_ORDER_MARK = r"^\uFEFF"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_ENDS_IN_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_QUOTE_STATE_COLUMNS = ("from_plain", "from_quoted")
# Validate before casting, because Spark also accepts literals such as "1d" and "0x1p3".
_NUMERIC_PATTERNS = {
    "double": r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$",
    "bigint": r"^\s*[+-]?\d+\s*$",
    "int": r"^\s*[+-]?\d+\s*$",
}


def _cast_or_null(text: Column, dtype: str) -> Column:
    """Cast to ``dtype``, returning null for empty strings and malformed or non-finite numbers."""
    if dtype == "string":
        return when(text != "", text)
    number = when(text.rlike(_NUMERIC_PATTERNS[dtype]), text.try_cast(dtype))
    return finite(number) if dtype == "double" else number


def write_csv_folder(df: DataFrame, table: Table) -> str:
    """Write ``df`` as a new CSV version of ``table`` and return the version's path."""
    writer = df.write.format("csv").options(**_DIALECT, lineSep="\n", emptyValue="")
    return table.save(writer).path


def _read_as_text(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Read all columns as strings, failing if a file's header differs from the first file's."""
    reader = spark.read.options(**_DIALECT, multiLine=multi_line, enforceSchema=False)
    # Spark generates a name for an unnamed index column, which would then fail header validation.
    columns = reader.csv(path).columns
    header = [
        "" if name == f"_c{index}" else name for index, name in enumerate(columns)
    ]
    return reader.schema(to_ddl(dict.fromkeys(header, "string"))).csv(path)


def read_csv_folder(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, str],
    headers: Mapping[str, str] | None = None,
    *,
    optional: Collection[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a shared header, selecting and casting ``fields`` by header name.

    Empty fields, NaN and malformed numbers become null. ``headers`` maps field names to CSV column
    names where they differ, and ``optional`` fields may be missing. If no values contain line
    breaks, pass ``multi_line=False`` to make the files splittable.
    """
    csv_names = {name: (headers or {}).get(name, name) for name in fields}
    raw_df = _read_as_text(spark, path, multi_line)
    missing = [name for name in fields if csv_names[name] not in raw_df.columns]
    if required := [csv_names[name] for name in missing if name not in optional]:
        raise MissingInputError(
            f"The CSV files in {path} lack the columns: {', '.join(required)}."
        )
    raw_df = raw_df.withColumns({csv_names[name]: lit("") for name in missing})

    def cast_field(name: str) -> Column:
        value = nullif(col(csv_names[name]), lit("")).try_cast(fields[name])
        return (nanvl(value, lit(None)) if fields[name] == "double" else value).alias(
            name
        )

    return raw_df.select(*map(cast_field, fields))


def _propagate_quote_state(chunks: DataFrame, running_window: WindowSpec) -> DataFrame:
    """Accumulate the per-chunk ``from_plain`` and ``from_quoted`` flags over ``running_window``.

    The flags say whether the text ends inside quotes when it starts outside or inside them,
    respectively. A chunk preserves that state, flips it, or resets it regardless of earlier chunks.
    """
    flips = col("from_plain").cast("int")
    n_flips = col("n_flips")
    resets_state = col("from_plain") == col("from_quoted")
    n_flips_before_reset = F.max(when(resets_state, n_flips - flips)).over(
        running_window
    )
    states = {
        name: coalesce(n_flips - n_flips_before_reset, n_flips + initial_state) % 2 == 1
        for initial_state, name in enumerate(_QUOTE_STATE_COLUMNS)
    }
    with_flip_counts = chunks.withColumn("n_flips", F.sum(flips).over(running_window))
    return with_flip_counts.withColumns(states).drop("n_flips")


def _read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's CSV lines with their line terminators and ``record_no`` (0 for the header).

    A file split may start inside a quoted field, so each split is evaluated for both initial quote
    states. One summary row per split is then used to resolve the actual state.
    """
    line = col("line")
    split_keys = ["file_path", "split_start"]
    lines = spark.read.text(folder, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
        col("value").rlike(_ENDS_IN_QUOTES).alias("from_plain"),
        concat(lit('"'), "value").rlike(_ENDS_IN_QUOTES).alias("from_quoted"),
    )
    split_window = Window.partitionBy(*split_keys).orderBy("place")
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    n_ends = {
        f"n_{name}": count_if(~col(name) & ~line.isin("", "\r"))
        for name in _QUOTE_STATE_COLUMNS
    }
    n_preceding_ends = {
        name: count.over(preceding_window) for name, count in n_ends.items()
    }
    lines = materialize(
        _propagate_quote_state(lines, split_window).withColumns(n_preceding_ends)
    )

    def select_by_state(prefix: str = "") -> Column:
        plain, quoted = (col(prefix + name) for name in _QUOTE_STATE_COLUMNS)
        return when(col("starts_quoted"), quoted).otherwise(plain)

    summaries = lines.groupBy(*split_keys, "file_size").agg(
        *[max_by(name, "place").alias(name) for name in _QUOTE_STATE_COLUMNS],
        *[count.alias(name) for name, count in n_ends.items()],
        F.sum(octet_length(line) + 1).alias("n_bytes"),
        F.max("place").alias("last_place"),
    )
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    # The reader strips line feeds and the 3-byte BOM, so a missing trailing line feed can only be
    # detected from the file size.
    extra_bytes = F.sum("n_bytes").over(file_window) - col("file_size")
    is_unterminated = lead("split_start").over(file_window).isNull() & extra_bytes.isin(
        1, 1 - 3
    )
    splits = (
        _propagate_quote_state(summaries, file_window)
        .withColumn("starts_quoted", lag("from_plain", 1, False).over(file_window))
        .withColumn(
            "offset",
            F.sum(select_by_state("n_")).over(file_window) - select_by_state("n_"),
        )
        .withColumn("unended_place", when(is_unterminated, col("last_place")))
        .select(*split_keys, "starts_quoted", "offset", "unended_place")
    )
    line_end = when(col("place") == col("unended_place"), "").otherwise("\n")
    record_no = col("offset") + select_by_state("n_")
    position = struct("split_start", "place").alias("position")
    return (
        lookup(lines, splits, split_keys)
        .withColumn("line", concat(line, line_end))
        .filter(select_by_state() | ~line.isin("\n", "\r\n"))
        .select(
            "file_path", "file_name", record_no.alias("record_no"), position, "line"
        )
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into one row per record and attach the file's header."""
    text = array_join(ordered_list("line", "position"), "")
    records = lines.groupBy("file_path", "file_name", "record_no").agg(
        regexp_extract(text, _RECORD, 1).alias("record")
    )
    header = _split_fields(col("record")).alias("header")
    headers = records.filter(col("record_no") == 0).select("file_path", header)
    return lookup(records.filter(col("record_no") > 0), headers, ["file_path"])


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        content = regexp_replace(field, rf'^"({_QUOTED_TEXT})"?', "$1")
        unquoted = replace(content, lit('""'), lit('"'))
        return when(field.startswith('"'), unquoted).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return transform(fields, unquote)


def _split_records(files: DataFrame) -> DataFrame:
    """Explode files into records with their header, repartitioning to avoid file size skew."""
    text = regexp_replace("file_text", _BYTE_ORDER_MARK, "")
    records = array_remove(regexp_extract_all(text, lit(_RECORD), 1), "")
    return (
        files.select("file_name", records.alias("records"))
        .withColumn("header", _split_fields(get("records", 0)))
        .select(
            "file_name",
            "header",
            posexplode_outer("records").alias("record_no", "record"),
        )
        .filter(col("record_no") > 0)
        .repartition("file_name", "record_no")
    )


def parse_deliveries(
    files: DataFrame,
    fields: Mapping[str, str],
    key: str,
    headers: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Parse whole CSV files, each against its own header, into valid and invalid records.

    Unknown columns are ignored and missing ones are null. A record is invalid if its field count
    differs from the header's or its ``key`` is null. Valid records have file_name, record_no and
    the typed ``fields``; invalid ones have file_name, record_no, record and reason.
    """
    return _parse_records(_split_records(files), fields, key, headers)


def read_delivery_folder(
    spark: SparkSession,
    folder: str,
    fields: Mapping[str, str],
    key: str,
    headers: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Parse a folder's files like ``parse_deliveries``, splitting large files across tasks."""
    Folder(spark, folder).refuse_hidden_files()
    return _parse_records(
        _assemble_records(_read_numbered_lines(spark, folder)), fields, key, headers
    )


def _parse_records(
    raw_records: DataFrame,
    fields: Mapping[str, str],
    key: str,
    headers: Mapping[str, str] | None,
) -> tuple[DataFrame, DataFrame]:
    def extract_field(name: str) -> Column:
        position = array_position("header", (headers or {}).get(name, name)).cast("int")
        return get("values", position - 1).alias(name)

    records = materialize(
        raw_records.withColumn("values", _split_fields(col("record")))
        .select(
            "file_name",
            "record_no",
            "record",
            (size("values") == size("header")).alias("fits_header"),
            *map(extract_field, fields),
        )
        .withColumns(
            {name: _cast_or_null(col(name), dtype) for name, dtype in fields.items()}
        )
    )
    reason = when(~col("fits_header"), "wrong number of fields").when(
        col(key).isNull(), f"{key} is missing"
    )
    lineage_columns = ["file_name", "record_no"]
    return (
        records.filter(reason.isNull()).select(*lineage_columns, *fields),
        records.filter(reason.isNotNull()).select(
            *lineage_columns, "record", reason.alias("reason")
        ),
    )
