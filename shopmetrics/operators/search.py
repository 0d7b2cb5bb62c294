"""Document search over the movie collection: token match, exact actor filter,
score ordering, paging, highlighting, and applying the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions import text as TX
from shopmetrics.operators.ranking import global_rank, page

DOC_COLUMNS = ["id", "name", "doubanScore", "actorList"]


def score_order() -> list[Column]:
    """Score descending with nulls last, then id: a total order on documents."""
    return [F.col("doubanScore").desc_nulls_last(), F.col("id").asc()]


def match_text(docs: DataFrame, q: str) -> DataFrame:
    """Documents whose name shares a token with ``q``."""
    return docs.where(TX.shares_token(F.col("name"), q))


def has_actor(a: str) -> Column:
    """True when some actor's name equals ``a`` byte for byte."""
    return F.coalesce(F.exists(F.col("actorList"), lambda x: x["name"] == F.lit(a)), F.lit(False))


def term_filter(docs: DataFrame, a: str) -> DataFrame:
    """Documents with an actor named exactly ``a``."""
    return docs.where(has_actor(a))


def search_hits(docs: DataFrame, q: str, a: str) -> DataFrame:
    """Documents matching both the text query and the actor filter."""
    return docs.where(TX.shares_token(F.col("name"), q) & has_actor(a))


def sort_hits(docs: DataFrame) -> DataFrame:
    """Every document with its rank by score."""
    return global_rank(docs.select("id", "doubanScore"), score_order()).select("rank", "id", "doubanScore")


def paginate(docs: DataFrame, offset: int = 0, size: int = 20) -> DataFrame:
    """One page of the score ranking."""
    return page(docs.select("id", "name", "doubanScore"), score_order(), offset, size).select(
        "rank", "id", "name", "doubanScore"
    )


def highlight_names(docs: DataFrame, q: str) -> DataFrame:
    """Matching documents with their query tokens wrapped in emphasis tags."""
    return match_text(docs, q).select("id", TX.highlight(F.col("name"), q).alias("highlight"))


def search(docs: DataFrame, q: str, a: str, offset: int = 0, size: int = 20) -> DataFrame:
    """Hits ranked by score, one page, with highlighted names."""
    hits = search_hits(docs, q, a).select("id", "name", "doubanScore")
    ranked = page(hits, score_order(), offset, size)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "id",
        "name",
        "doubanScore",
        TX.highlight(F.col("name"), q).alias("highlight"),
    )


def search_total(docs: DataFrame, q: str, a: str) -> DataFrame:
    """Number of hits before paging (one row)."""
    return search_hits(docs, q, a).agg(F.count(F.lit(1)).alias("hits"))


def upsert(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change feed: each changed id takes its latest version whole.

    Documents and changes are unioned and ranked per id in one shuffle: a
    change beats the stored document, a later ``changed_at`` beats an earlier
    one and a greater ``change_id`` breaks ties.  The per-id limit runs
    before and after the shuffle, so an id changed many times moves one row
    per task.
    """
    stored = docs.select(
        *DOC_COLUMNS,
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("_at"),
        F.lit(None).cast("bigint").alias("_cid"),
    )
    changed = changes.select(
        *DOC_COLUMNS, F.lit(1).alias("_src"), F.col("changed_at").alias("_at"), F.col("change_id").alias("_cid")
    )
    w = Window.partitionBy("id").orderBy(F.col("_src").desc(), F.col("_at").desc(), F.col("_cid").desc())
    return (
        stored.unionByName(changed)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*DOC_COLUMNS)
    )


def get_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored documents for the ids asked for; unknown ids give no row."""
    asked = ids.select("id").distinct()  # an id asked many times is one row before the join
    return docs.join(asked, "id", "left_semi").select(*DOC_COLUMNS)
