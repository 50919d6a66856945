"""Strict readers for vertex, edge and ranking text files, and a writer for text output."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from linkscore.functions import lines
from linkscore.plans import filesystem
from linkscore.plans.ordering import add_row_numbers_from_runs
from linkscore.plans.workspace import store

# Entries expected in an output folder written by this library, excluding partition subfolders.
OUTPUT_ENTRY_PATTERN = re.compile(
    r"part-[0-9][\w-]*(\.txt(\.\w+)?)?|_(SUCCESS|temporary|rejected)|\..*\.crc"
)
SAVE_MODES = ("overwrite", "errorifexists")

_DECODED_PATH_EXPR = "url_decode(replace(_path, '+', '%2B'))"


class MalformedLineError(ValueError):
    """Raised when an input line does not match the expected format."""


def read_vertices(spark: SparkSession, path: str) -> DataFrame:
    """Read a vertex file as ``id, name``. Raises :class:`MalformedLineError`."""
    return ParsedFiles(spark, path, lines.parse_vertices).checked().select("id", "name")


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read an edge file as raw ``src, dst`` pairs. Raises :class:`MalformedLineError`."""
    return ParsedFiles(spark, path, lines.parse_edges).checked().select("src", "dst")


def read_ranking(
    spark: SparkSession, folder: str, keys: Sequence[str] = (), keep_text: bool = False
) -> DataFrame:
    """Read a ranking folder as ``src, dst, score, ord``. Raises :class:`MalformedLineError`.

    ``ord`` is the 1-based line number across the part files and defines the rank, regardless of
    score. Other files are skipped. ``keys`` are partition columns read from ``key=value``
    subfolders, each of which is a separate ranking. ``keep_text`` adds the raw ``line`` column.
    """
    numbered_df = _add_line_numbers(
        _read_ranking_lines(spark, folder, keys, keep_text), keys, "ord"
    )
    return numbered_df.select(
        *keys, "src", "dst", "score", "ord", *(["line"] if keep_text else [])
    )


def read_ranking_runs(
    spark: SparkSession, folder: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Read a ranking without numbering its lines, for callers that only need their order.

    This is cheaper than :func:`read_ranking`. Sort by ``run`` (the file split), then by ``ord``.
    """
    run_expr = f"struct({_DECODED_PATH_EXPR} AS file, _split AS start) AS run"
    return _read_ranking_lines(spark, folder, keys).selectExpr(
        *keys, "src", "dst", "score", run_expr, "_slot AS ord"
    )


class ParsedFiles:
    """Lines of text files, parsed in parallel by file split and materialized.

    Lines are materialized before they are numbered, because a second scan may split the files
    differently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | list[str],
        parser: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = (),
        keep_text: bool = False,
        **options: str,
    ):
        raw_df = _scan(spark, path, keys, **options)
        parsed_df = (
            parser(raw_df) if keep_text else lines.clear_valid_line_text(parser(raw_df))
        )
        self._stored = store(parsed_df, malformed="count(reason)")

    def numbered(self) -> DataFrame:
        """Return all lines with their ``file`` (the full path) and ``line_no``."""
        numbered_df = _add_line_numbers(self._stored.frame, ["_path"], "line_no")
        return numbered_df.withColumn("file", expr(_DECODED_PATH_EXPR)).drop("_path")

    def checked(self) -> DataFrame:
        """Return all lines, or raise :class:`MalformedLineError` for the first malformed one."""
        if self._stored.figures["malformed"]:
            malformed_df = self.numbered().filter("reason IS NOT NULL")
            raise MalformedLineError(
                describe_malformed(malformed_df.orderBy("file", "line_no").first())
            )
        return self._stored.frame


def describe_malformed(row: Row) -> str:
    """Format the error message for a malformed line."""
    return f"{row.file}, line {row.line_no}: {row.reason} in {row.line!r}"


def write_lines(
    df: DataFrame, folder: str, mode: str, partition_by: Sequence[str] = ()
) -> None:
    """Write the ``line`` column as part files. The ``_SUCCESS`` marker is written last."""
    validate_output_folder(df.sparkSession, folder, mode, partition_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    writer.options(**filesystem.SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by).text(
        folder
    )


def validate_output_folder(
    spark: SparkSession, folder: str, mode: str, keys: Sequence[str] = ()
) -> None:
    """Raise unless ``folder`` is safe to write in ``mode`` (``overwrite`` or ``errorifexists``).

    To catch a mistyped path, ``overwrite`` is rejected if the folder contains anything other than
    text part files, marker files and partition subfolders for ``keys``.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"The save mode must be one of {', '.join(SAVE_MODES)}.")
    if mode != "overwrite" and filesystem.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    for name in filesystem.list_folder(spark, folder):
        if keys and name.startswith(f"{keys[0]}="):
            validate_output_folder(spark, f"{folder}/{name}", mode, keys[1:])
        elif not OUTPUT_ENTRY_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{folder} holds {name!r}, so it is not earlier output."
            )


def validate_output_excludes_inputs(
    spark: SparkSession, output: str, *inputs: str
) -> None:
    """Raise if the ``output`` folder is or contains any of the ``inputs``, which may be globs."""
    output_prefix = filesystem.qualify_path(spark, output).rstrip("/") + "/"
    for pattern in inputs:
        if any(
            f"{path}/".startswith(output_prefix)
            for path in filesystem.expand_glob(spark, pattern)
        ):
            raise FileExistsError(f"{output} holds the input {pattern}.")


def _read_ranking_lines(
    spark: SparkSession, folder: str, keys: Sequence[str], keep_text: bool = False
) -> DataFrame:
    options = {"pathGlobFilter": lines.RANKING_FILE_GLOB}
    return ParsedFiles(
        spark, folder, lines.parse_rankings, keys, keep_text, **options
    ).checked()


def _scan(
    spark: SparkSession, path: str | list[str], keys: Sequence[str], **options: str
) -> DataFrame:
    """Read each ``line`` with its partition ``keys``, file path, split offset and ordering ID."""
    # An empty partitioned write creates no subfolders to read the partition values from.
    is_partitioned = keys and any(
        "=" in name for name in filesystem.list_folder(spark, path)
    )
    schema = ", ".join(
        f"{name} string" for name in ("line", *(keys if is_partitioned else ()))
    )
    raw_df = spark.read.schema(schema).options(**options).text(path)
    return raw_df.selectExpr(
        "line",
        *(
            f"coalesce({key if is_partitioned else 'NULL'}, '') AS {key}"
            for key in keys
        ),
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _slot",
    )


def _add_line_numbers(
    df: DataFrame, group_columns: Sequence[str], output_column: str
) -> DataFrame:
    run_columns = [
        column for column in ("_path", "_split") if column not in group_columns
    ]
    return add_row_numbers_from_runs(
        df,
        group_columns,
        run_columns,
        [expr(_DECODED_PATH_EXPR), "_split"],
        output_column,
    )
