"""Read a feed's CSV files as untyped strings with file lineage.

Each record is one line, and the first line of a file is always skipped. Spark's CSV reader would
skip the first non-blank line instead, so files are read as text and split into fields here.

A file's name is its path relative to the feed's directory. A file too large to write in one piece
may arrive as a ``file_name=<name>`` directory of part files, each with its own header. Like a
file, the directory must appear atomically, and it is treated as one logical file ``<name>``.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from ordermill.entities import Entity
from ordermill.functions.expressions import evaluate_once
from ordermill.sources.files import Files

# Maximum number of files or part files that a regular micro-batch picks up.
FILES_PER_BATCH = 10_000
# ``replay_wave=<value>`` directories let a replay deliver many files at once. They are excluded
# from file names.
REPLAY_WAVE_COLUMN = "replay_wave"

_SPLIT_FILE = re.compile(r".*?/file_name=[^/]*(?=/)")
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


@dataclass(frozen=True)
class CsvFormat:
    """The CSV dialect of a feed.

    Without ``line_break``, LF, CRLF and CR all end a line. Without ``quote``, quotes are ordinary
    characters; with it, a quoted field may contain the delimiter and quotes escaped by doubling.
    """

    delimiter: str = ","
    null_words: tuple[str, ...] = ("", "NULL")
    line_break: str | None = None
    quote: str | None = None

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or (
            self.quote is not None and len(self.quote) != 1
        ):
            raise ValueError("the delimiter and the quote must be one character each")

    def split(self, line_col: str) -> Column:
        """Split a line into an array of fields. An empty line yields one field."""
        delimiter = re.escape(self.delimiter)
        if self.quote is None:
            return F.split(line_col, delimiter)
        quote = re.escape(self.quote)
        quoted_pattern = f"{quote}[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+{quote}"
        field_pattern = rf"({quoted_pattern}|[^{delimiter}]*+){delimiter}"

        def unquote_field(field: Column) -> Column:
            unquoted = substring(field, 2, length(field) - 2)
            unquoted = replace(unquoted, lit(2 * self.quote), lit(self.quote))
            return when(field.rlike(rf"\A{quoted_pattern}\z"), unquoted).otherwise(
                field
            )

        terminated = concat(line_col, lit(self.delimiter))
        return transform(
            regexp_extract_all(terminated, lit(field_pattern)), unquote_field
        )

    def field_count(self, line_col: str) -> Column:
        return size(self.split(line_col))

    def is_header(self, line_col: str, entity: Entity) -> Column:
        """Check whether a line matches the feed's header, ignoring case and any byte order mark."""
        header = re.escape(self.delimiter.join(entity.fields))
        return col(line_col).rlike(rf"(?i)\A\uFEFF?{header}\z")


PLAIN_CSV = CsvFormat()


def read_feed(
    spark: SparkSession, folder: str, entity: Entity, csv_format: CsvFormat = PLAIN_CSV
) -> DataFrame:
    """Read the well-formed rows of all files in ``folder`` as a single batch."""
    return well_formed_rows(read_records(spark, folder, csv_format), entity, csv_format)


def read_records(
    spark: SparkSession,
    folder: str,
    csv_format: CsvFormat = PLAIN_CSV,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read each non-header ``line`` with its ``fields`` and ``file_name`` in a single scan.

    Reads all files in ``folder``, unless ``only`` restricts the scan to specific paths within it.
    """
    paths = _escape_globs([folder] if only is None else only)
    lines_df = spark.read.text(
        paths, lineSep=csv_format.line_break, recursiveFileLookup=True
    )
    path = col("_metadata.file_path")
    is_first_block = col("_metadata.file_block_start") == 0
    return (
        lines_df.select(
            "value", _name_unless_header(spark, folder)(path, is_first_block)
        )
        .toDF("line", "file_name")
        .filter("file_name IS NOT NULL")
        .select(
            "line", evaluate_once(csv_format.split("line")).alias("fields"), "file_name"
        )
    )


def list_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """List the ``uri`` and ``modified_at`` of each file or part file, without opening it."""
    reader = reader.format("binaryFile").schema(_LISTING_SCHEMA)
    files_df = reader.load(folder, recursiveFileLookup=True)
    return files_df.selectExpr(
        "_metadata.file_path AS uri", "modificationTime AS modified_at"
    )


def resolve_file_paths(spark: SparkSession, uris: Collection[str]) -> list[str]:
    """Resolve the URIs of files and part files to logical file paths.

    A multipart file is included only if its first part is in ``uris``. However a listing is split
    into batches, exactly one batch therefore gets the whole file.
    """
    logical_paths = {uri: _logical_file_path(uri) for uri in uris}
    multipart_dirs = {
        unquote(path) for uri, path in logical_paths.items() if path != uri
    }
    reader = spark.read.option("recursiveFileLookup", True)
    part_uris = (
        reader.text(_escape_globs(multipart_dirs)).inputFiles()
        if multipart_dirs
        else []
    )
    # Compare paths only, since the same scheme and host can be written in several ways.
    part_paths_desc = sorted((urlsplit(uri).path for uri in part_uris), reverse=True)
    first_parts = set(
        {_logical_file_path(path): path for path in part_paths_desc}.values()
    )
    return sorted(
        unquote(path)
        for uri, path in logical_paths.items()
        if path == uri or urlsplit(uri).path in first_parts
    )


def make_file_name_resolver(spark: SparkSession, folder: str) -> Callable[[str], str]:
    """Return a function mapping the URI of a file or part file in ``folder`` to its ``file_name``.

    The function references nothing in this library, so executors do not need the library installed.
    """
    depth = urlsplit(quote(Files(spark, folder).absolute(folder), "/:@")).path.count(
        "/"
    )

    def resolve_file_name(uri: str) -> str:
        segments = []
        for segment in unquote(urlsplit(uri).path).split("/")[depth + 1 :]:
            key, separator, value = segment.partition("=")
            if separator and key == "file_name":
                # Spark writes this placeholder for an empty partition value.
                return "/".join(
                    [
                        *segments,
                        unquote(value.replace("__HIVE_DEFAULT_PARTITION__", "")),
                    ]
                )
            if not (separator and key == REPLAY_WAVE_COLUMN):
                segments.append(segment)
        return "/".join(segments)

    return resolve_file_name


def well_formed_rows(
    records_df: DataFrame, entity: Entity, csv_format: CsvFormat
) -> DataFrame:
    """Map fields to the feed's columns by position, skipping lines with the wrong field count."""
    columns = []
    for position, name in enumerate(entity.fields):
        field = get("fields", position)
        columns.append(when(~field.isin(*csv_format.null_words), field).alias(name))
    return records_df.filter(size("fields") == len(columns)).select(
        *columns, "file_name"
    )


def malformed_records(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the lines that ``well_formed_rows`` skips, with their field counts."""
    lines_df = records_df.selectExpr(
        "file_name", "size(fields) AS field_count", "line AS line_text"
    )
    return lines_df.filter(col("field_count") != len(entity.fields))


def _name_unless_header(
    spark: SparkSession, folder: str
) -> Callable[[Column, Column], Column]:
    """Return a UDF mapping a line's URI and first-block flag to ``file_name`` (null for headers).

    No built-in identifies a file's first line without a shuffle or a second scan. The UDF detects
    file boundaries between consecutive lines, and the line text itself stays in the JVM.
    """
    resolve_file_name = make_file_name_resolver(spark, folder)

    def resolve_names(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        seen_uris = set()
        for uris, is_first_block in batches:
            encoded = uris.dictionary_encode()
            distinct_uris = encoded.dictionary.to_pylist()
            uri_ids = encoded.indices.to_numpy()
            first_block_rows = np.flatnonzero(
                is_first_block.to_numpy(zero_copy_only=False)
            )
            is_header = np.zeros(len(uris), bool)
            for uri_id, first_index in zip(
                *np.unique(uri_ids[first_block_rows], return_index=True), strict=True
            ):
                is_header[first_block_rows[first_index]] = (
                    distinct_uris[uri_id] not in seen_uris
                )
                seen_uris.add(distinct_uris[uri_id])
            file_names = pa.array(map(resolve_file_name, distinct_uris), pa.string())
            yield file_names.take(pa.array(uri_ids, mask=is_header))

    # Mark the UDF nondeterministic so that Spark cannot filter out lines before it sees them.
    return arrow_udf(resolve_names, "string").asNondeterministic()


def _escape_globs(paths: Iterable[str]) -> list[str]:
    return [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]


def _logical_file_path(path: str) -> str:
    """Return the ``file_name=<name>`` directory of a part file, or any other path unchanged."""
    return match[0] if (match := _SPLIT_FILE.match(path)) else path
