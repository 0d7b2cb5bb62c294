"""Search and sales queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from shopmetrics.plans import sales as PS
from shopmetrics.plans import search as PD
from tests.conftest import assert_same_rows


def _with_text_actors(fn):
    def run(spark, data_dir):
        df = fn(spark, data_dir)
        if "actorList" in df.columns:
            from pyspark.sql import functions as F

            df = df.withColumn("actorList", F.col("actorList").cast("string"))
        return df

    run.__name__ = fn.__name__
    return run


CASES = [
    (PD.match_text, PD.MATCH_TEXT_SQL),
    (PD.term_filter, PD.TERM_FILTER_SQL),
    (PD.sort_hits, PD.SORT_HITS_SQL),
    (PD.paginate, PD.PAGINATE_SQL),
    (PD.highlight_names, PD.HIGHLIGHT_NAMES_SQL),
    (PD.movie_search, PD.MOVIE_SEARCH_SQL),
    (PD.movie_search_total, PD.MOVIE_SEARCH_TOTAL_SQL),
    (PD.movie_search_after_upsert, PD.MOVIE_SEARCH_AFTER_UPSERT_SQL),
    (PS.sale_detail, PS.SALE_DETAIL_ALL_SQL),
    (PS.search_sales_total, PS.SEARCH_SALES_TOTAL_SQL),
    (PS.sale_detail_search, PS.SALE_DETAIL_SEARCH_SQL),
    (PS.sales_by_age, PS.SALES_BY_AGE_SQL),
    (PS.sales_by_gender, PS.SALES_BY_GENDER_SQL),
    (PS.sales_stats_panel, PS.SALES_STATS_PANEL_SQL),
    (PS.sales_by_region, PS.SALES_BY_REGION_SQL),
    (PS.region_bands, PS.REGION_BANDS_SQL),
    (PS.sales_by_category, PS.SALES_BY_CATEGORY_SQL),
    (PS.user_sku_daily, PS.USER_SKU_DAILY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)
