"""Equi-joins that stay balanced when a few keys hold a large share of rows.

``top_keys`` finds the k most frequent values of a key column with a hash
aggregate (partial on every task) and a top-k: at most k rows, so the result
may be broadcast whatever the data size.  ``salted_join`` then joins a large
table to a table unique on the key: rows of the hot keys get a salt from a
hash of a row id and the matching rows on the other side are replicated once
per salt, so each hot key is spread over ``salts`` tasks.  Other keys join
with salt 0 exactly as before.  After the top k keys are set apart, no key
holds more than 1/k of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_keys(df: DataFrame, key: str, k: int = 16) -> DataFrame:
    """The ``k`` most frequent non-null values of ``key`` (one column, at most k rows)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col(key)).limit(k).select(key)


def salted_join(
    large: DataFrame,
    unique_side: DataFrame,
    key: str,
    hot: DataFrame,
    salt_from: list[str],
    salts: int = 32,
) -> DataFrame:
    """Inner join ``large`` to ``unique_side`` on ``key``, spreading the ``hot`` keys.

    ``hot`` has at most a few rows (from ``top_keys``) and is broadcast.
    ``salt_from`` names columns of ``large`` whose hash picks a row's salt
    deterministically, so retried tasks place rows the same way.
    """
    flags = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    salted = large.join(flags, key, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(salts))).otherwise(F.lit(0)),
    )
    copies = unique_side.join(flags, key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    )
    return salted.drop("_hot").join(copies.drop("_hot"), [key, "_salt"]).drop("_salt")
