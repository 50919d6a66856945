"""Column expressions for vertex pairs stored in ``src`` and ``dst``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

PAIR_COLUMNS = ["src", "dst"]
DEFAULT_SEED = 42


def has_both_endpoints() -> Column:
    """Return true if both endpoints are non-null, meaning both authors were resolved."""
    return expr("src IS NOT NULL AND dst IS NOT NULL")


def canonical_pair(left: str = "src", right: str = "dst") -> list[Column]:
    """Return the pair ordered so that ``src <= dst``. Neither input may be null."""
    return [
        expr(f"least({left}, {right}) AS src"),
        expr(f"greatest({left}, {right}) AS dst"),
    ]


def explode_both_directions(src_alias: str = "src", dst_alias: str = "dst") -> Column:
    """Explode each pair into a forward and a reversed row with the given column names."""
    return expr(f"stack(2, src, dst, dst, src) AS ({src_alias}, {dst_alias})")


def explode_endpoints() -> Column:
    """Explode each pair into one ``id`` row per endpoint."""
    return expr("explode(array(src, dst)) AS id")


def is_finite(value: Column) -> Column:
    """Return true if the value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def seeded_hash(seed: int, *columns: str | Column) -> Column:
    """Return a uniform 64-bit hash. Unlike ``rand``, it is stable across partitioning and retries."""
    return xxhash64(lit(seed).cast("long"), *columns)
