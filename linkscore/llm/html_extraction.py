"""Extract a page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from linkscore.llm.html_tokens import LINK_WORD, WORD, tokenize
from linkscore.llm.tasks import add_package_to_worker_path, map_texts

# Clip probabilities this far from 0 and 1 so that no single token outweighs a paragraph.
MIN_PROBABILITY = 0.005
UNSEEN_WORD = math.log(2)
UNSEEN_TAG = -math.log(2)


@dataclass(frozen=True)
class ContentModel:
    """Content extraction model with a score per token kind: positive for words, negative for tags."""

    scores: Mapping[str, float]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add or overwrite ``text`` with the main text extracted from the full ``html``.

        The main text is the highest-scoring token span, extended to block boundaries. Menus, ads,
        comments and other marked-up boilerplate are not scored and are excluded even within the
        span. HTML entities are decoded, and blocks and words are joined by a single space. All rows
        and other columns are preserved, without a shuffle. Null or empty HTML, or a page without
        words, produces an empty string.
        """
        return pages.withColumn("text", col("html")).withColumn(
            "text", map_texts(self._main_texts, "string")
        )

    def main_text(self, page: str) -> str:
        """Extract the main text of a single page."""
        tokens = [token for token in tokenize(page) if not token.in_furniture]
        start, end = find_max_subarray(
            token.weight
            * self.scores.get(token.kind, UNSEEN_WORD if token.text else UNSEEN_TAG)
            for token in tokens
        )
        while 0 < start < end and not tokens[start - 1].ends_block:
            start -= 1
        while start < end < len(tokens) and not tokens[end].ends_block:
            end += 1
        text = "".join(
            " " if token.ends_block else token.text for token in tokens[start:end]
        )
        return " ".join(text.split())

    def _main_texts(self, pages: pa.Array) -> pa.Array:
        return pa.array(
            [self.main_text(page) for page in _decode_pages(pages)], pa.string()
        )


def train_content_model(pages: DataFrame, max_kinds: int = 1_000) -> ContentModel:
    """Learn token scores from labelled pages, i.e. those whose ``html`` marks up the article.

    The label is an ``article`` or ``main`` element, ``role="main"`` or ``itemprop="articleBody"``,
    added by the author or an annotator. If a token kind occurs inside the article with probability
    p, a tag scores log p and a word scores -log(1 - p). The trained model applies to both labelled
    and unlabelled pages. Tags outside the ``max_kinds`` most frequent default to p = 1/2, as do all
    tags if no page is labelled.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total_counts, article_counts = Counter(), Counter()
            for tokens in (
                list(tokenize(page)) for page in _decode_pages(batch["html"])
            ):
                if any(token.in_article for token in tokens):
                    for token in tokens:
                        total_counts[token.kind] += token.weight
                        article_counts[token.kind] += token.weight * token.in_article
            if total_counts:
                columns = [
                    list(total_counts),
                    list(total_counts.values()),
                    [article_counts[kind] for kind in total_counts],
                ]
                yield pa.record_batch(columns, names=["kind", "total", "inside"])

    add_package_to_worker_path(pages.sparkSession)
    token_counts = (
        pages.select(col("html").cast("string").cast("binary").alias("html"))
        .mapInArrow(count_tokens, "kind string, total long, inside long")
        .groupBy("kind")
        .agg(expr("sum(total) AS total"), expr("sum(inside) AS inside"))
        .orderBy(desc("total"), "kind")
        .limit(max_kinds)
    )
    return ContentModel(
        {row.kind: _score_token(*row) for row in token_counts.collect()}
    )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return ``(start, end)`` of the first maximum-sum subarray; empty if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = i, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_span, best_sum = (start, i + 1), current_sum
    return best_span


def _score_token(kind: str, total_count: int, article_count: int) -> float:
    probability = min(
        max((article_count + 1) / (total_count + 2), MIN_PROBABILITY),
        1 - MIN_PROBABILITY,
    )
    return (
        -math.log(1 - probability)
        if kind in (WORD, LINK_WORD)
        else math.log(probability)
    )


def _decode_pages(pages: pa.Array) -> Iterator[str]:
    return ((page.as_py() or b"").decode(errors="replace") for page in pages)
