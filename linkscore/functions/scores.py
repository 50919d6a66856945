"""Neighbourhood scores, as SQL over a pair's ``shared``, ``src_degree`` and ``dst_degree``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Formula:
    """A scoring expression and its vertex sort keys.

    ``favours`` sorts vertices so that, all else being equal, pairs with an earlier vertex rank
    higher. This allows the top pairs to be found without enumerating all pairs.
    """

    name: str
    sql: str
    favours: tuple[str, ...]

    def score(self, name: str = "score") -> Column:
        """Return the score expression aliased as ``name``."""
        return expr(self.sql).alias(name)

    def vertex_order(self) -> list[Column]:
        """Return sort keys over ``id`` and ``degree`` that put the best-ranking vertex first."""
        return [expr(key) for key in self.favours]


COMMON_NEIGHBOURS = Formula("common_neighbours", "shared", ("id",))
JACCARD = Formula(
    "jaccard",
    "if(shared = 0, 0D, shared / (src_degree + dst_degree - shared))",
    ("degree", "id"),
)
PREFERENTIAL_ATTACHMENT = Formula(
    "preferential_attachment", "src_degree * dst_degree", ("-degree", "id")
)
NEIGHBOURHOOD_FORMULAS = (COMMON_NEIGHBOURS, JACCARD, PREFERENTIAL_ATTACHMENT)
