"""Document-search queries over ``movie_docs`` and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.operators import search as S
from shopmetrics.session import new_run_dir
from shopmetrics.sources.tables import SCHEMAS, read_table

DEFAULT_QUERY = "red"
DEFAULT_ACTOR = "Mara Quill"


def docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_docs")


def match_text(spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """Documents whose title shares a word with the query."""
    return S.match_text(docs(spark, data_dir), q).select("id", "name")


def term_filter(spark: SparkSession, data_dir: str, a: str = DEFAULT_ACTOR) -> DataFrame:
    """Documents with an actor named exactly ``a``."""
    return S.term_filter(docs(spark, data_dir), a).select("id")


def sort_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents ranked by score."""
    return S.sort_hits(docs(spark, data_dir))


def paginate(spark: SparkSession, data_dir: str, offset: int = 0, size: int = 20) -> DataFrame:
    """One page of the score ranking."""
    return S.paginate(docs(spark, data_dir), offset, size)


def highlight_names(spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """Matching titles with the query words emphasised."""
    return S.highlight_names(docs(spark, data_dir), q)


def movie_search(
    spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY, a: str = DEFAULT_ACTOR, offset: int = 0, size: int = 20
) -> DataFrame:
    """Text match plus actor filter, ranked by score, one page, highlighted."""
    return S.search(docs(spark, data_dir), q, a, offset, size)


def movie_search_total(spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY, a: str = DEFAULT_ACTOR) -> DataFrame:
    """Number of search hits before paging."""
    return S.search_total(docs(spark, data_dir), q, a)


def upserted(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.upsert(docs(spark, data_dir), read_table(spark, data_dir, "movie_doc_changes"))


def movie_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply the change feed and write the result as a new snapshot table."""
    out = out or new_run_dir(spark, "movie_snapshot")
    upserted(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.schema(SCHEMAS["movie_docs"]).parquet(out)


def movie_search_after_upsert(
    spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY, a: str = DEFAULT_ACTOR, offset: int = 0, size: int = 20
) -> DataFrame:
    """The document search run on the collection after the change feed."""
    return S.search(upserted(spark, data_dir), q, a, offset, size)


def get_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents for every id named in the change feed."""
    return S.get_documents(docs(spark, data_dir), read_table(spark, data_dir, "movie_doc_changes"))


# Reference SQL (DuckDB).  RE2 has no class intersection, so "letters and
# digits that are not Han" is written with negated classes.
_TOKENS = (
    "list_transform(regexp_extract_all({col}, "
    "'\\p{{Han}}|(?:[^\\P{{L}}\\p{{Han}}]|[^\\P{{N}}\\p{{Han}}])+'), lambda t: lower(t))"
)
_PIECES = (
    "regexp_extract_all({col}, "
    "'\\p{{Han}}|(?:[^\\P{{L}}\\p{{Han}}]|[^\\P{{N}}\\p{{Han}}])+|[^\\p{{L}}\\p{{N}}]+')"
)
_MATCH = "coalesce(list_has_any(" + _TOKENS.format(col="name") + ", ['red']), false)"
_ACTOR = "coalesce(list_bool_or(list_transform(actorList, lambda x: x.name = 'Mara Quill')), false)"
_HIGHLIGHT = (
    "array_to_string(list_transform(" + _PIECES.format(col="name")
    + ", lambda p: CASE WHEN lower(p) = 'red' THEN '<em>' || p || '</em>' ELSE p END), '')"
)

MATCH_TEXT_SQL = f"SELECT id, name FROM movie_docs WHERE {_MATCH}"

TERM_FILTER_SQL = f"SELECT id FROM movie_docs WHERE {_ACTOR}"

SORT_HITS_SQL = """
SELECT row_number() OVER (ORDER BY doubanScore DESC NULLS LAST, id) AS rank, id, doubanScore FROM movie_docs"""

PAGINATE_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY doubanScore DESC NULLS LAST, id) AS rank, id, name, doubanScore
FROM movie_docs) WHERE rank <= 20"""

HIGHLIGHT_NAMES_SQL = f"SELECT id, {_HIGHLIGHT} AS highlight FROM movie_docs WHERE {_MATCH}"

MOVIE_SEARCH_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY doubanScore DESC NULLS LAST, id) AS INTEGER) AS rank, id, name, doubanScore,
    {_HIGHLIGHT} AS highlight
  FROM movie_docs WHERE {_MATCH} AND {_ACTOR}) WHERE rank <= 20"""

MOVIE_SEARCH_TOTAL_SQL = f"SELECT count(*) AS hits FROM movie_docs WHERE {_MATCH} AND {_ACTOR}"

_UPSERTED = """
WITH latest AS (
  SELECT id, name, doubanScore, actorList FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM movie_doc_changes) WHERE rn = 1
), snapshot AS (
  SELECT id, name, doubanScore, actorList FROM movie_docs WHERE id NOT IN (SELECT id FROM latest)
  UNION ALL SELECT * FROM latest
)"""

MOVIE_UPSERT_SQL = _UPSERTED + "\nSELECT id, name, doubanScore, CAST(to_json(actorList) AS VARCHAR) AS actorList FROM snapshot"

MOVIE_SEARCH_AFTER_UPSERT_SQL = _UPSERTED + MOVIE_SEARCH_SQL.replace("FROM movie_docs", "FROM snapshot")

GET_DOCUMENTS_SQL = """
SELECT id, name, doubanScore, CAST(to_json(actorList) AS VARCHAR) AS actorList FROM movie_docs
WHERE id IN (SELECT id FROM movie_doc_changes)"""
