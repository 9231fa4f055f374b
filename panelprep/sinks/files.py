"""Export DataFrames as directories of part files. Each write overwrites the output directory."""

from pyspark.sql import DataFrame

# RFC 4180: a header line, and quotes doubled inside quoted fields. If unset, charToEscapeQuoteEscaping defaults to
# NUL, which drops that character from the data.
CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
# Text formats are 10-20x larger than Parquet, and gzip is the most widely supported codec for them.
GZIP = "gzip"
# Compressed files aren't splittable, so cap the number of records per file.
COMPRESSED_FILE_RECORDS = 250_000


def write_csv(
    frame: DataFrame, path: str, max_records: int = 0, compression: str | None = None
) -> None:
    """Write UTF-8 CSV with a header. Whitespace isn't trimmed; null and ``''`` both become empty fields.

    ``max_records`` limits the number of records per file. ``compression`` is a codec name, such as ``GZIP``.
    """
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = frame.write.options(
        **CSV_DIALECT, **whitespace_options, emptyValue="", lineSep="\n"
    )
    writer.options(**_file_options(compression, max_records)).csv(
        path, mode="overwrite"
    )


def write_json(frame: DataFrame, path: str, compression: str | None = None) -> None:
    """Write UTF-8 JSON Lines, including null fields. ``compression`` is a codec name."""
    options = _file_options(compression) if compression else {}
    frame.write.options(**options).json(path, mode="overwrite", ignoreNullFields=False)


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Write a lossless Parquet export and return a DataFrame that reads it back."""
    frame.write.parquet(path, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _file_options(compression: str | None, max_records: int = 0) -> dict:
    if not compression:
        return {"maxRecordsPerFile": max_records}
    records_per_file = min(
        max_records or COMPRESSED_FILE_RECORDS, COMPRESSED_FILE_RECORDS
    )
    # Level 3 is the highest of zlib's fast compression levels.
    return {
        "maxRecordsPerFile": records_per_file,
        "compression": compression,
        "zlib.compress.level": "THREE",
    }
