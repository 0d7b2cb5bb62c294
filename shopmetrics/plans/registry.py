"""Names of the batch queries, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.plans import activity, behaviour, dashboard, jobs, orders, sales, search, upkeep

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {
    # Daily active devices
    "first_launch": activity.first_launch,
    "dau_total": activity.dau_total,
    "dau_by_day": activity.dau_by_day,
    "dau_by_hour": activity.dau_by_hour,
    "hourly_vs_yesterday": activity.hourly_vs_yesterday,
    "cumulative_dau": activity.cumulative_dau,
    "hourly_active": activity.hourly_active,
    "hourly_active_vs_yesterday": activity.hourly_active_vs_yesterday,
    "day_over_day": activity.day_over_day,
    "previous_day": activity.previous_day,
    "new_users": activity.new_users,
    "new_users_by_day": activity.new_users_by_day,
    "launch_count": activity.launch_count,
    "top_terms": activity.top_terms,
    "dau_by_province": activity.dau_by_province,
    "dau_by_channel": activity.dau_by_channel,
    "dau_by_version": activity.dau_by_version,
    "late_launch_report": activity.late_launch_report,
    "approx_dau_by_day": activity.approx_dau_by_day,
    "approx_hourly_active": activity.approx_hourly_active,
    "event_vs_ingest_day": activity.event_vs_ingest_day,
    "facts_to_json": activity.facts_to_json,
    # Behaviour
    "app_sessions": behaviour.app_sessions,
    "page_flow": behaviour.page_flow,
    "sku_views_to_sales": behaviour.sku_views_to_sales,
    "user_retention": behaviour.user_retention,
    "purchase_funnel": behaviour.purchase_funnel,
    "linked_accounts": behaviour.linked_accounts,
    "return_forecast": behaviour.return_forecast,
    "bought_together": orders.bought_together,
    "sales_by_channel": orders.sales_by_channel,
    # Jobs that write
    "user_first_launch": upkeep.user_first_launch,
    "collect_app_logs": jobs.collect_app_logs,
    "archive_logs": jobs.archive_logs,
    "write_topics": jobs.write_topics,
    "batch_dau_facts": jobs.batch_dau_facts,
    "write_counts": jobs.write_counts,
    "scan_day": jobs.scan_day,
    "incremental_dau_append": jobs.incremental_dau_append,
    "sink_dau_by_day": jobs.sink_dau_by_day,
    "sink_duplicates": jobs.sink_duplicates,
    "rebuild_dau_days": jobs.rebuild_dau_days,
    "read_from_offsets": jobs.read_from_offsets,
    "offset_marks_next": jobs.offset_marks_next,
    "resume_from_offsets": jobs.resume_from_offsets,
    # Dashboard
    "dashboard_totals": dashboard.dashboard_totals,
    "dashboard_hourly": dashboard.dashboard_hourly,
    "dashboard_tiles": dashboard.dashboard_tiles,
    # Document search
    "movie_search": search.movie_search,
    "movie_search_total": search.movie_search_total,
    "movie_upsert": search.movie_upsert,
    "movie_search_after_upsert": search.movie_search_after_upsert,
    "get_documents": search.get_documents,
    "match_text": search.match_text,
    "term_filter": search.term_filter,
    "sort_hits": search.sort_hits,
    "paginate": search.paginate,
    "highlight_names": search.highlight_names,
    # Sales
    "sale_detail": sales.sale_detail,
    "sale_detail_search": sales.sale_detail_search,
    "search_sales_total": sales.search_sales_total,
    "sales_by_age": sales.sales_by_age,
    "sales_by_gender": sales.sales_by_gender,
    "sales_stats_panel": sales.sales_stats_panel,
    "sales_by_region": sales.sales_by_region,
    "region_bands": sales.region_bands,
    "sales_by_category": sales.sales_by_category,
    "user_sku_daily": sales.user_sku_daily,
}


def run(spark: SparkSession, name: str, data_dir: str, **params) -> DataFrame:
    return QUERIES[name](spark, data_dir, **params)
