"""Read and parse uploaded spreadsheets: many small CSV files, each with its own header.

Spark's CSV reader uses one header for all files and cannot distinguish missing fields from empty ones. Each
sheet is therefore loaded as a single row containing the file's text and parsed with built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_substr,
    replace,
    row_number,
    sha2,
    size,
    split,
    timestamp_millis,
    transform,
    when,
    xxhash64,
)

from larder.functions.text import WHITE_SPACE
from larder.sources.schemas import SALES_SHEET_COLUMNS, SKU_COL
from larder.sources.workspace import list_files

# RFC 4180. An unmatched quote is treated as literal text, so malformed quoting never fails a job.
# Possessive quantifiers avoid recursion in the regex engine, regardless of field length.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD_PATTERN = rf"(?!\r?\n|\z){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class SheetLayout:
    """The required headers for a sheet type, and whether to trim header whitespace before matching."""

    kind: str
    headers: tuple[str, ...]
    trim_headers: bool

    @property
    def columns(self) -> list[str]:
        """The lowercased headers, used as output column names."""
        return [header.lower() for header in self.headers]


SALES_SHEET_LAYOUT = SheetLayout("sales", SALES_SHEET_COLUMNS, trim_headers=False)
RECIPE_SHEET_LAYOUT = SheetLayout(
    "recipe", (SKU_COL, "pizza_ingredients", "Items_Qty_In_Grams"), trim_headers=True
)


def read_sheet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file directly in ``folder`` as one row. ``csv_text`` is null for files not ending in ``.csv``.

    ``received_at`` is the file's modification time. ``sheet_id`` is a hash of the file name and that time,
    so it is stable across runs, while a file re-uploaded under the same name gets a new ID.
    """
    files_df = spark.read.text(
        folder, wholetext=True, pathGlobFilter="[^_.]*.[cC][sS][vV]"
    )
    files_df = files_df.select(
        "_metadata.file_name", "_metadata.file_modification_time", "value"
    )
    file_name = col("file_name")
    modified_at = col("file_modification_time")
    return files_df.union(_read_skipped_files(spark, folder)).select(
        xxhash64(file_name, modified_at).alias("sheet_id"),
        file_name,
        modified_at.cast("timestamp_ntz").alias("received_at"),
        make_valid_utf8("value").alias("csv_text"),
    )


def _read_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, mtime and text of empty, non-CSV and hidden files. Only hidden CSVs are read, on executors."""

    @arrow_udf("binary")
    def read_contents(uris: pa.Array) -> pa.Array:
        def read_file(uri: str) -> bytes:
            file_system, path = fs.FileSystem.from_uri(uri)
            with file_system.open_input_file(path) as file:
                return file.read()

        return pa.array(
            [uri and read_file(uri) for uri in uris.to_pylist()], pa.binary()
        )

    all_files = [
        (file, file.name.lower().endswith(".csv")) for file in list_files(spark, folder)
    ]
    skipped_files = [
        (file.name, file.modified, file.uri if is_csv and file.size else None)
        for file, is_csv in all_files
        if file.name.startswith(("_", ".")) or not (is_csv and file.size)
    ]
    skipped_df = spark.createDataFrame(
        skipped_files, "name string, modified long, uri string"
    )
    return skipped_df.select(
        "name", timestamp_millis("modified"), read_contents("uri").cast("string")
    )


def compute_text_digest() -> Column:
    """Return the SHA-256 hash of ``csv_text`` as ``digest``, to identify sheets with identical content."""
    return sha2("csv_text", 256).alias("digest")


def deduplicate_sheets(sheets_df: DataFrame) -> DataFrame:
    """Keep the earliest sheet per ``digest``. Spark drops duplicates within each partition before the shuffle."""
    dedup_window = Window.partitionBy("digest").orderBy("received_at", "sheet_id")
    return (
        sheets_df.withColumn("_copy", row_number().over(dedup_window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def split_records(sheets_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Explode sheets into one row per data record, with its parsed fields and the sheet's missing columns.

    A sheet with no data records produces one row with a null ``row_no``.
    """
    position_exprs = [
        f"int(array_position(header, '{name}')) - 1" for name in layout.headers
    ]
    parsed_df = sheets_df.withColumns(
        {"text": _get_text_without_bom(), "header": _parse_header(layout)}
    ).select(
        "sheet_id",
        "received_at",
        size("header").alias("n_columns"),
        array_join(_find_missing_headers(col("header"), layout), ",").alias(
            "missing_columns"
        ),
        expr(f"array({', '.join(position_exprs)}) AS positions"),
        regexp_extract_all("text", lit(_CSV_RECORD_PATTERN), 0).alias("records"),
    )
    records_df = parsed_df.selectExpr(
        "*", "posexplode_outer(slice(records, 2, size(records))) AS (position, record)"
    )
    return records_df.withColumn("fields", _split_fields(col("record"))).selectExpr(
        "sheet_id",
        "received_at",
        "n_columns",
        "missing_columns",
        "missing_columns = '' AS accepted",
        "position + 1 AS row_no",
        "record",
        "array_size(fields) != n_columns AS is_ragged",
        *(
            f"nullif(get(fields, positions[{i}]), '') AS {name}"
            for i, name in enumerate(layout.columns)
        ),
    )


def has_required_headers(layout: SheetLayout) -> Column:
    """Check whether a sheet's header contains all required columns."""
    return size(_find_missing_headers(_parse_header(layout), layout)) == 0


def _get_text_without_bom() -> Column:
    return expr(
        f"coalesce(if(startswith(csv_text, '{_BYTE_ORDER_MARK}'), substr(csv_text, 2), csv_text), '')"
    )


def _parse_header(layout: SheetLayout) -> Column:
    names = _split_fields(
        regexp_substr(_get_text_without_bom(), lit(_CSV_RECORD_PATTERN))
    )
    if layout.trim_headers:
        names = transform(names, lambda name: btrim(name, lit(WHITE_SPACE)))
    return coalesce(names, array())


def _find_missing_headers(header: Column, layout: SheetLayout) -> Column:
    return array_except(lit(list(layout.headers)), header)


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def validate_sheets(sheets_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return each sheet's row and column counts, and whether it has all required columns."""
    return (
        split_records(sheets_df, layout)
        .groupBy("sheet_id", "n_columns", "missing_columns", "accepted")
        .agg(
            count("row_no").alias("n_rows"), count_if("is_ragged").alias("ragged_rows")
        )
        .select(
            lit(layout.kind).alias("sheet_kind"),
            "sheet_id",
            "n_columns",
            "n_rows",
            "ragged_rows",
            "missing_columns",
            "accepted",
        )
    )


def extract_valid_records(sheets_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return the well-formed records of accepted sheets as raw strings, with empty fields as null."""
    valid_df = split_records(sheets_df, layout).filter(
        col("accepted") & ~col("is_ragged")
    )
    return valid_df.select("sheet_id", "row_no", "received_at", *layout.columns)


def extract_quarantined_records(sheets_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return the records and rejected sheets excluded by ``extract_valid_records``, with the rejection reason."""
    invalid_df = split_records(sheets_df, layout).filter(
        ~col("accepted") | col("is_ragged")
    )
    return invalid_df.select(
        lit(layout.kind).alias("sheet_kind"),
        "sheet_id",
        "row_no",
        when(col("accepted"), "ragged_record")
        .otherwise("missing_columns")
        .alias("reason"),
        "missing_columns",
        "record",
    )


def find_rejected_sheets(sheets_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return the sheets that fail header validation, with their file names and rejection reasons."""
    reason = (
        when(_get_text_without_bom() == "", "no_csv_text")
        .otherwise("missing_columns")
        .alias("reason")
    )
    return sheets_df.filter(~has_required_headers(layout)).select(
        "sheet_id", "file_name", "received_at", reason
    )
