"""Validate and read CSV files in place, using Spark's CSV parser and its options.

Unlike ``csv_files``, this module supports files of any size and multiline records. Tasks read only the listed files,
regardless of their names, and strictly decode them into blocks of complete records, which Spark splits and parses.
Quoting must be well formed, but values are validated only as strictly as Spark does, and records have no line numbers.
"""

import codecs
import io
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import BinaryIO, ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode_outer,
    from_csv,
    lit,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import StructType

from weirhouse.functions.binding import with_column_evaluated_once
from weirhouse.functions.errors import NOT_CSV, SCHEMA_MISMATCH, UNREADABLE
from weirhouse.functions.paths import has_extension
from weirhouse.sources.directories import split_files, flat_map_rows
from weirhouse.sources.landed import ValidationResult, exclude_files
from weirhouse.sources.locations import PathResolver, make_relative_resolver
from weirhouse.sources.workspace import store

_MALFORMED_COLUMN = "_malformed"
_BLOCK_CHARS = 1024**2


class _Dialect(NamedTuple):
    """Read options that define record and field boundaries.

    The delimiter, quote and escape are stored as regex patterns that work in both Python and Spark.
    """

    encoding: str
    delimiter: str
    quote: str
    escape: str
    comment: str
    has_header: bool
    is_multiline: bool

    @classmethod
    def of(cls, options: Mapping[str, str]) -> "_Dialect":
        normalised = {name.lower(): str(value) for name, value in options.items()}
        if normalised.get("linesep", "\n").strip("\r\n"):
            raise ValueError("Lines must end with CR, LF or both")
        return cls(
            codecs.lookup(
                normalised.get("encoding", normalised.get("charset", "UTF-8"))
            ).name,
            re.escape(
                normalised.get("sep", normalised.get("delimiter", ",")).replace(
                    r"\t", "\t"
                )
            ),
            re.escape(normalised.get("quote", '"') or "\0"),
            re.escape(normalised.get("escape", "\\") or "\0"),
            normalised.get("comment", ""),
            *(
                normalised.get(name, "").lower() == "true"
                for name in ("header", "multiline")
            ),
        )

    @property
    def can_split(self) -> bool:
        return not self.is_multiline and "\n".encode(self.encoding) == b"\n"

    @property
    def opened(self) -> str:
        """Regex matching a quoted value up to, but not including, its closing quote."""
        special = self.quote + self.escape
        return f"{self.quote}(?:[^{special}]++|{self.escape}[{special}]|{self.quote}{{2}}|[^{self.quote}])*+"

    @property
    def record(self) -> str:
        return (
            rf"(?:[^{self.quote}\r\n]++|{self.opened}{self.quote}?)++"
            if self.is_multiline
            else r"[^\r\n]++"
        )

    def is_well_quoted(self, record: Column) -> Column:
        value = f"(?> *+{self.opened}{self.quote}(?:(?!{self.delimiter}) )*+|(?:(?!{self.delimiter})[^{self.quote}])*+)"
        return ~record.rlike(self.quote) | record.rlike(
            rf"\A{value}(?:{self.delimiter}{value})*+\z"
        )


@dataclass(frozen=True)
class CsvFolderFormat:
    """The declared schema and Spark read ``options`` for the CSV files under ``location``.

    The methods take a listing of that directory, optionally filtered. Unless multiline records are enabled, each
    file is read in parallel in splits of about ``part_bytes``.
    """

    schema: StructType
    location: str
    options: Mapping[str, str] = field(default_factory=dict)
    part_bytes: int = 32 * 1024**2
    name: ClassVar[str] = "csv"

    def check(self, files_df: DataFrame) -> DataFrame:
        """Validate each file, adding an error ``message`` (null if valid), ``n_records`` and ``n_bad``."""
        return _summarize_validation(self._parse(files_df), files_df.columns)

    def sift(self, files_df: DataFrame) -> ValidationResult:
        """Validate and read the files in a single pass."""
        parsed_df, _ = store(self._parse(files_df))
        validation_df, _ = store(_summarize_validation(parsed_df, files_df.columns))
        lineage_columns = [
            "file_path",
            "updated_at AS file_updated_at",
            "bigint(NULL) AS line_no",
        ]
        records_df = parsed_df.where("NOT is_bad").selectExpr(
            *lineage_columns, "record.*"
        )
        return ValidationResult(
            validation_df,
            exclude_files(records_df, validation_df.where("message IS NOT NULL")),
        )

    def read_valid(self, files_df: DataFrame) -> DataFrame:
        """Return typed records from the valid files, with the ``ORIGIN`` columns first."""
        return self.sift(files_df).records

    def _parse(self, files_df: DataFrame) -> DataFrame:
        """Parse files into one row per ``record``, flagged with ``is_bad``. Empty blocks yield a null record."""
        dialect = _Dialect.of(self.options)
        splits_df = split_files(
            files_df, self.part_bytes if dialect.can_split else None
        )
        read_split = partial(
            _read_part,
            make_relative_resolver(files_df.sparkSession, self.location),
            dialect,
        )
        blocks_df = flat_map_rows(
            splits_df,
            read_split,
            StructType([*files_df.schema])
            .add("_text", "string")
            .add("_is_first", "boolean"),
        )

        lines = regexp_extract_all("_text", lit(dialect.record), 0)
        if dialect.comment:
            lines = F.filter(lines, lambda line: ~line.startswith(dialect.comment))
        if dialect.has_header:
            lines = F.filter(lines, lambda line, index: (index > 0) | ~col("_is_first"))
        lines_df = blocks_df.select(
            *files_df.columns,
            col("_text").isNull().alias("is_unread"),
            lines.alias("_line"),
        )
        lines_df = lines_df.withColumn("_line", explode_outer("_line"))

        options = {name.lower(): str(value) for name, value in self.options.items()}
        options |= {
            "mode": "PERMISSIVE",
            "columnnameofcorruptrecord": _MALFORMED_COLUMN,
        }
        schema_ddl = (
            StructType([*self.schema.toNullable()])
            .add(_MALFORMED_COLUMN, "string")
            .toDDL()
        )
        parsed_df = with_column_evaluated_once(
            lines_df, "record", from_csv("_line", schema_ddl, options)
        )
        is_bad = col("record")[_MALFORMED_COLUMN].isNotNull() | ~dialect.is_well_quoted(
            col("_line")
        )
        return parsed_df.withColumns(
            {"is_bad": is_bad, "record": col("record").dropFields(_MALFORMED_COLUMN)}
        ).drop("_line")


def _summarize_validation(parsed_df: DataFrame, file_columns: list[str]) -> DataFrame:
    is_readable = ~bool_or("is_unread")
    message = (
        when(~has_extension(col("file_path"), CsvFolderFormat.name), NOT_CSV)
        .when(~is_readable, UNREADABLE)
        .when(bool_or("is_bad"), SCHEMA_MISMATCH)
    )
    return parsed_df.groupBy(*file_columns).agg(
        when(is_readable, count("is_bad")).alias("n_records"),
        when(is_readable, count_if("is_bad")).alias("n_bad"),
        message.alias("message"),
    )


def _read_part(find: PathResolver, dialect: _Dialect, part: dict) -> Iterator[dict]:
    """Yield one row per text block of a split, and a row without text if the file is not a CSV or is unreadable."""
    if part["size_bytes"] is None or not part["file_path"].endswith(
        f".{CsvFolderFormat.name}"
    ):
        yield part
        return
    filesystem, path = find(part["file_path"])
    is_first = part["part"] == 0
    encoding = (
        "utf-8-sig" if is_first and dialect.encoding == "utf-8" else dialect.encoding
    )
    try:
        with io.BufferedReader(filesystem.open_input_file(path), _BLOCK_CHARS) as file:
            for block in _iter_text_blocks(
                io.TextIOWrapper(_read_split_lines(file, part), encoding, newline=""),
                dialect,
            ):
                yield {**part, "_text": block, "_is_first": is_first}
                is_first = False
    except (FileNotFoundError, UnicodeError):
        yield part


def _read_split_lines(file: BinaryIO, part: dict) -> BinaryIO:
    """Return a stream of the lines that start within the split's byte range."""
    if part["n_parts"] == 1:
        return file

    def find_split_start(split_index: int) -> int:
        if not split_index:
            return 0
        file.seek(split_index * part["size_bytes"] // part["n_parts"] - 1)
        file.readline()
        return file.tell()

    start = find_split_start(part["part"])
    end = find_split_start(part["part"] + 1)
    file.seek(start)
    return io.BytesIO(file.read(end - start))


def _iter_text_blocks(stream: io.TextIOBase, dialect: _Dialect) -> Iterator[str]:
    """Yield a text stream as one or more blocks that end on record boundaries."""
    records_pattern = re.compile(rf"(?:(?:{dialect.record})?+[\r\n])*+")
    buffer = ""
    while chunk := stream.read(max(_BLOCK_CHARS, len(buffer))):
        buffer += chunk
        if end := records_pattern.match(buffer).end():
            yield buffer[:end]
            buffer = buffer[end:]
    yield buffer
