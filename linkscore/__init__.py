"""Link prediction on collaboration graphs with PySpark: score, rank and evaluate unlinked pairs."""

from linkscore.evaluation.holdout import CoreRule, Holdout
from linkscore.evaluation.scorers import evaluate_scorers
from linkscore.functions.scores import (
    COMMON_NEIGHBOURS,
    JACCARD,
    PREFERENTIAL_ATTACHMENT,
)
from linkscore.operators.graph import Graph
from linkscore.operators.paths import graph_distance, shortest_paths
from linkscore.operators.ranking import rank_pairs, shuffle_pairs
from linkscore.operators.scores import (
    common_neighbours,
    jaccard_coefficient,
    preferential_attachment,
    random_scores,
)
from linkscore.operators.shortlist import best_candidates, best_partners
from linkscore.sources.text import (
    MalformedLineError,
    read_edges,
    read_ranking,
    read_vertices,
)

__all__ = [
    "COMMON_NEIGHBOURS",
    "JACCARD",
    "PREFERENTIAL_ATTACHMENT",
    "CoreRule",
    "Graph",
    "Holdout",
    "MalformedLineError",
    "best_candidates",
    "best_partners",
    "common_neighbours",
    "evaluate_scorers",
    "graph_distance",
    "jaccard_coefficient",
    "preferential_attachment",
    "random_scores",
    "rank_pairs",
    "read_edges",
    "read_ranking",
    "read_vertices",
    "shortest_paths",
    "shuffle_pairs",
]
