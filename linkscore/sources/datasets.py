"""Load many small graphs in one batch. Each dataset is the input folder of one graph.

Lines are read from text files or from tables with one row per line. A malformed line rejects only
its own dataset, so the other datasets are still processed.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, size, split

from linkscore.functions import lines
from linkscore.plans import filesystem
from linkscore.plans.combining import union_by_name
from linkscore.plans.workspace import materialize, store
from linkscore.sources.tables import read_table
from linkscore.sources.text import ParsedFiles, describe_malformed, write_lines

log = logging.getLogger(__name__)

DATASET = ("dataset",)
VERTICES, OLD, NEW, RANKING = ALL_KINDS = ("vertices", "old", "new", "ranking")
# Glob patterns for each input kind within a dataset folder. Vertex and edge inputs are either a
# single file (plain or compressed) or a folder of such shards.
_FILE_SUFFIX_GLOB = "{,.txt}{,.gz,.bz2}"
INPUT_PATTERNS = {
    VERTICES: f"vertices{_FILE_SUFFIX_GLOB}",
    OLD: f"edges_old{_FILE_SUFFIX_GLOB}",
    NEW: f"edges_new{_FILE_SUFFIX_GLOB}",
    RANKING: f"ranking/{lines.RANKING_FILE_GLOB}",
}
REJECTED_FOLDER = "_rejected"
# Exclude up to this many rejected datasets with a scan filter, avoiding a join on every read.
MAX_FILTER_NAMES = 200

_PARSERS = {
    VERTICES: lines.parse_vertices,
    OLD: lines.parse_edges,
    NEW: lines.parse_edges,
    RANKING: lines.parse_rankings,
}


@dataclass(frozen=True)
class DatasetLines:
    """Parsed lines of many datasets: ``dataset, kind, file, line_no``, the fields and ``reason``.

    ``names`` lists every dataset, including those whose files were all ignored, and may contain
    duplicates.
    """

    parsed: DataFrame
    names: DataFrame

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, kinds: Sequence[str] = ALL_KINDS
    ) -> DatasetLines:
        """Read the requested input kinds from the vertex, edge and ranking line tables."""
        tables, parsed_dfs = [], []
        if VERTICES in kinds:
            tables.append(read_table(spark, data_dir, "vertex_lines"))
            labelled = tables[-1].withColumns(
                {"kind": lit(VERTICES), "file": lit(VERTICES)}
            )
            parsed_dfs.append(lines.parse_vertices(labelled))
        if eras := [era for era in (OLD, NEW) if era in kinds]:
            tables.append(read_table(spark, data_dir, "edge_lines"))
            labelled = tables[-1].selectExpr(
                "* EXCEPT (era)", "era AS kind", "era AS file"
            )
            parsed_dfs.append(
                lines.parse_edges(labelled.filter(col("kind").isin(eras)))
            )
        if RANKING in kinds:
            tables.append(read_table(spark, data_dir, "ranking_lines"))
            part_lines = tables[-1].filter(
                col("file_name").rlike(lines.RANKING_FILE_PATTERN)
            )
            labelled = part_lines.withColumns(
                {"kind": lit(RANKING), "file": col("file_name")}
            )
            parsed_dfs.append(lines.parse_rankings(labelled.drop("file_name")))
        names = union_by_name(table.select("dataset") for table in tables)
        return cls(
            materialize(lines.clear_valid_line_text(union_by_name(parsed_dfs))), names
        )

    @classmethod
    def from_folders(
        cls, spark: SparkSession, root: str, kinds: Sequence[str] = ALL_KINDS
    ) -> DatasetLines:
        """Read the requested input kinds from ``root/<dataset>/``. Missing inputs are allowed.

        ``root`` may be a glob pattern. See :data:`INPUT_PATTERNS` for the dataset folder layout.
        """
        if not any(filesystem.expand_glob(spark, root)):
            raise FileNotFoundError(f"{root} does not exist.")
        parsed = union_by_name(
            _read_inputs_of_kind(spark, root, kind) for kind in kinds
        )
        return cls(parsed, parsed.select("dataset"))

    def malformed(self) -> DataFrame:
        """Return ``dataset, file, line_no, line, reason`` for every malformed line."""
        malformed_lines = self.parsed.filter("reason IS NOT NULL")
        return malformed_lines.select("dataset", "file", "line_no", "line", "reason")

    def accept(self, unit: Sequence[str] = DATASET) -> Datasets:
        """Group lines by ``unit`` (default: dataset) and reject groups with a malformed line."""
        first_error = expr("min(struct(file, line_no, line, reason)) AS first")
        rejected = store(
            self.malformed()
            .groupBy(*unit)
            .agg(first_error)
            .select("dataset", "first.*")
        )
        if not rejected.rows:
            return Datasets(self.parsed, self.names.distinct(), rejected.frame)
        use_filter = rejected.rows <= MAX_FILTER_NAMES and tuple(unit) == DATASET
        errors = rejected.frame.orderBy(*unit).take(rejected.rows if use_filter else 1)
        reason = describe_malformed(errors[0])
        log.warning(
            "Rejected %s: %s (the first of %d)",
            errors[0].dataset,
            reason,
            rejected.rows,
        )
        if use_filter:
            is_accepted = ~col("dataset").isin([error.dataset for error in errors])
            valid_rows = self.parsed.filter(is_accepted)
            names = self.names.filter(is_accepted).distinct()
        else:
            valid_rows = self.parsed.join(rejected.frame, list(unit), "left_anti")
            names = self.names.distinct().join(rejected.frame, "dataset", "left_anti")
        return Datasets(valid_rows, names, rejected.frame, rejected.rows)


@dataclass(frozen=True)
class Datasets:
    """Typed rows of the accepted datasets and the first malformed line of each rejected one."""

    rows: DataFrame
    names: DataFrame
    rejected: DataFrame
    rejections: int = 0

    def vertices(self) -> DataFrame:
        """Return the vertices as ``dataset, line_no, id, name``."""
        return self._of_kind(VERTICES).select("dataset", "line_no", "id", "name")

    def edges(self, *eras: str) -> DataFrame:
        """Return the edges of the given snapshots as ``dataset, era, line_no, src, dst``."""
        return self._of_kind(*eras).selectExpr(
            "dataset", "kind AS era", "line_no", "src", "dst"
        )

    def ranking(self) -> DataFrame:
        """Return ``dataset, src, dst, score, ord``; ``ord`` sorts by file, then line number."""
        columns = ["dataset", "src", "dst", "score", "struct(file, line_no) AS ord"]
        return self._of_kind(RANKING).selectExpr(*columns)

    def report_rejected(self, output: str) -> None:
        """Write each rejection and its malformed line to ``output/_rejected/`` as JSON Lines."""
        folder = f"{output}/{REJECTED_FOLDER}"
        write_lines(
            self.rejected.selectExpr("to_json(struct(*)) AS line"), folder, "overwrite"
        )
        if self.rejections:
            log.warning("All rejections are listed in %s", folder)

    def _of_kind(self, *kinds: str) -> DataFrame:
        return self.rows.filter(col("kind").isin(*kinds))


def build_input_pattern(root: str, kind: str) -> str:
    """Build the glob pattern that matches one input kind across all datasets."""
    return f"{root.rstrip('/')}/*/{INPUT_PATTERNS[kind]}"


def _read_inputs_of_kind(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Read and parse one input kind across all datasets.

    ``dataset`` is the folder directly under ``root``. For vertex and edge shards, ``file`` is
    ``kind/<shard name>``.
    """
    pattern = build_input_pattern(root, kind)
    paths = [pattern] if any(filesystem.expand_glob(spark, pattern)) else []
    parsed = ParsedFiles(
        spark, paths, _PARSERS[kind], recursiveFileLookup="true"
    ).numbered()
    root_depth = len(re.findall("[^/]+", filesystem.qualify_path(spark, root)))
    path_parts = split("file", "/+")
    shard = F.slice(path_parts, root_depth + 3, size(path_parts))
    file = (
        concat_ws("/", shard) if kind == RANKING else concat_ws("/", lit(kind), shard)
    )
    return parsed.withColumns(
        {"dataset": path_parts[root_depth], "kind": lit(kind), "file": file}
    )
