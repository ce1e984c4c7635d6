"""Join helpers that keep the broadcast side provably small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension we ever ship whole to every task; well under Spark's
# default 10 MB auto-broadcast threshold for the narrow dimension rows here.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger input is returned
    unchanged, and Spark then picks a shuffle join (or converts it at runtime
    with adaptive execution when the real size turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def one_row(df: DataFrame) -> DataFrame:
    """Hint for a global aggregate: it has exactly one row, so broadcasting it is free."""
    return F.broadcast(df)


def hot_keys(df: DataFrame, key: str, share: float = 1e-3, sample: float = 0.01,
             seed: int = 17) -> DataFrame:
    """Keys holding more than ``share`` of the rows of ``df``, estimated from a sample.

    At most ``1 / share`` keys can pass, so the result has a proven size bound
    and may be broadcast.  A key the sample misses is still joined correctly,
    only without the skew treatment.
    """
    s = df.select(key).sample(fraction=sample, seed=seed)
    total = s.agg(F.count(F.lit(1)).alias("total"))
    counts = s.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return (counts.crossJoin(F.broadcast(total))
            .filter(F.col("n") > F.col("total") * share).select(key))


def skew_aware_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                    share: float = 1e-3, keys: Sequence | None = None, salts: int = 32) -> DataFrame:
    """Join a large fact table to a dimension keyed by ``key`` (one row per key).

    Rows of the few keys holding more than ``share`` of the facts (a hit
    track) are dealt over ``salts`` tasks by a hash of their other columns,
    and meet a copy of the dimension row in each.  Rows without a key, which a
    left join keeps, are dealt out too.  Everything goes through one join, so
    the facts are read once.  ``how`` is ``inner`` or ``left``.  ``keys`` names
    the hot keys where they are known; otherwise a sample of ``fact`` gives them.
    """
    if how not in ("inner", "left"):
        raise ValueError(how)
    hot = keys if keys is not None else [r[0] for r in hot_keys(fact, key, share).collect()]  # 1 / share at most
    is_hot = F.col(key).isin([k for k in hot if k is not None])
    deal = F.pmod(F.xxhash64(*[c for c in fact.columns if c != key]), F.lit(salts)).cast("int")
    every = F.sequence(F.lit(0), F.lit(salts - 1))
    facts = fact.withColumn("_salt", F.when(is_hot | F.col(key).isNull(), deal).otherwise(F.lit(0)))
    copies = dim.withColumn("_salt", F.explode(F.when(is_hot, every).otherwise(F.array(F.lit(0)))))
    return facts.join(copies, [key, "_salt"], how).drop("_salt")
