"""Listing sources: the raw capture table, the listings CSV file and the canonical export.

Two header conventions exist. The raw captures use the original names
(``price_aprox_usd``, ``barrio``...), the second export uses canonical names. Both are
mapped onto one canonical schema here, before any cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.config import (
    CANONICAL_COLUMNS,
    CATEGORICAL_COLUMNS,
    COLUMN_ALIASES,
    CSV_MISSING_TOKENS,
    NUMERIC_COLUMNS,
)
from tasador.functions.expressions import finite_or_null, null_if_missing_token, parse_number


class MissingColumnsError(ValueError):
    """A listing table lacks required columns; the message names all of them."""


def table_path(data_dir: str, name: str) -> str:
    """Where a table of the folder lies: one Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Count, bytes and a digest of the names, sizes and times of a table's files; reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(data_dir, name))
    stamp = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count("*"), F.sum("length"), F.bit_xor(stamp)).first())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_listings_csv(
    spark: SparkSession,
    path: str,
    typed_columns: dict[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a headed listings CSV file keeping every cell as text.

    Empty cells and the usual missing markers (``NA``, ``NaN``, ``None``, ``#N/A``...) become
    null; any other text is kept exactly, white space, case and line breaks included.
    Columns named in ``typed_columns`` are cast to the given type after the read.

    ``multiline`` keeps line breaks inside quoted fields; it makes each file one split, so
    a large input should be many files. A missing path is an error.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    raw = reader.csv(path)
    typed_columns = typed_columns or {}
    return raw.select(
        *[
            (F.col(f"`{c}`").cast(typed_columns[c]) if c in typed_columns
             else null_if_missing_token(F.col(f"`{c}`"), CSV_MISSING_TOKENS)).alias(c)
            for c in raw.columns
        ]
    )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename original header names to canonical names.

    Nothing is renamed when all eight canonical names already exist. Otherwise every alias
    present is renamed. A table with neither all canonical names nor any alias is an error.
    """
    columns = set(df.columns)
    if all(c in columns for c in CANONICAL_COLUMNS):
        return df
    present = {old: new for old, new in COLUMN_ALIASES.items() if old in columns}
    if not present:
        raise MissingColumnsError(
            "Listing table has neither the canonical columns nor their original names: "
            + ", ".join(c for c in CANONICAL_COLUMNS if c not in columns)
        )
    return df.withColumnsRenamed(present)


def select_required(df: DataFrame, key_columns: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """Project the key columns and the eight canonical columns; name every missing one."""
    missing = [c for c in CANONICAL_COLUMNS if c not in df.columns]
    if missing:
        raise MissingColumnsError("Missing required columns: " + ", ".join(missing))
    keys = [c for c in key_columns if c in df.columns]
    return df.select(*keys, *CANONICAL_COLUMNS)


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Parse the six numeric columns and null out missing text markers.

    A numeric cell is a number only if, ignoring surrounding white space, it is a plain
    decimal with optional sign, fraction and exponent; anything else is null. Columns that
    already hold numbers keep them, with NaN and infinities turned into null.
    """
    types = dict(df.dtypes)
    exprs = {}
    for c in NUMERIC_COLUMNS:
        if types[c] == "string":
            exprs[c] = parse_number(F.col(c))
        else:
            exprs[c] = finite_or_null(F.col(c).cast("double"))
    for c in CATEGORICAL_COLUMNS:
        exprs[c] = null_if_missing_token(F.col(c).cast("string"))
    return df.withColumns(exprs)


def canonical_listings(df: DataFrame, key_columns: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """Rename, project and parse a listing table: the typed input of every cleaning job."""
    return coerce_numeric(select_required(normalize_columns(df), key_columns))


def union_listing_sources(captures: DataFrame, feed: DataFrame) -> DataFrame:
    """Combine the raw captures and the canonical export into one canonical listing table.

    One row per input row of either source, copies included; no repair, filter or
    deduplication. ``source`` names the table and ``captured_at`` is its capture time.
    """
    parts = []
    for name, df, time_column in (
        ("listing_rows", captures, "scraped_at"),
        ("listing_feed", feed, "exported_at"),
    ):
        typed = canonical_listings(
            df.withColumnRenamed(time_column, "captured_at"), key_columns=("listing_id", "captured_at")
        )
        parts.append(typed.select(F.lit(name).alias("source"), "*"))
    return parts[0].unionByName(parts[1])
