"""Explicit schemas and readers for the Parquet tables the jobs consume.

Reading with a declared schema keeps column types stable across files and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACTOR = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    # One delivered record of the raw log topic.
    "log_records": T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("key", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("timestamp", T.TimestampType()),
        ]
    ),
    # Committed read position per topic partition (exclusive end).
    "offset_marks": T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("next_offset", T.LongType()),
        ]
    ),
    # The nine-column daily-active fact.
    "dau_history": T.StructType(
        [T.StructField(c, T.StringType()) for c in ("mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi")]
        + [T.StructField("ts", T.LongType())]
    ),
    "movie_docs": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("doubanScore", T.DoubleType()),
            T.StructField("actorList", T.ArrayType(ACTOR)),
        ]
    ),
    "movie_doc_changes": T.StructType(
        [
            T.StructField("change_id", T.LongType()),
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("doubanScore", T.DoubleType()),
            T.StructField("actorList", T.ArrayType(ACTOR)),
            T.StructField("changed_at", T.TimestampType()),
        ]
    ),
    "shop_users": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("user_level", T.IntegerType()),
            T.StructField("birthday", T.DateType()),
            T.StructField("gender", T.StringType()),
            T.StructField("create_time", T.TimestampType()),
        ]
    ),
    "skus": T.StructType(
        [
            T.StructField("sku_id", T.LongType()),
            T.StructField("spu_id", T.LongType()),
            T.StructField("sku_name", T.StringType()),
            T.StructField("price", T.DecimalType(18, 2)),
            T.StructField("tm_id", T.LongType()),
            T.StructField("category1_name", T.StringType()),
            T.StructField("category2_name", T.StringType()),
            T.StructField("category3_name", T.StringType()),
        ]
    ),
    "shop_orders": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("province_id", T.LongType()),
            T.StructField("order_status", T.StringType()),
            T.StructField("create_time", T.TimestampType()),
            T.StructField("operate_time", T.TimestampType()),
        ]
    ),
    "order_details": T.StructType(
        [
            T.StructField("order_detail_id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("sku_id", T.LongType()),
            T.StructField("order_price", T.DecimalType(18, 2)),
            T.StructField("sku_num", T.LongType()),
            T.StructField("create_time", T.TimestampType()),
        ]
    ),
    # Region dimension: area_code is the app log's common.ar.
    "provinces": T.StructType(
        [
            T.StructField("province_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("area_code", T.StringType()),
            T.StructField("region_name", T.StringType()),
        ]
    ),
}

FACT_COLUMNS = ["mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"]
FACT_SCHEMA = SCHEMAS["dau_history"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None, by: list[str] | None = None) -> DataFrame:
    """Hash-spread a scan that arrives in fewer splits than the session has cores.

    A small table stored as one Parquet row group is read by a single task;
    spreading it first lets CPU-heavy steps such as JSON parsing use every
    core.  Large inputs already have many splits and pass through untouched,
    so this never adds a shuffle where the data is big.  Hashing on ``by``
    (rather than round-robin) is deterministic without a sort and keeps
    equal keys together for a later deduplication.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df  # sessions without direct access to the context keep the scan as it is
    if splits >= target:
        return df
    return df.repartition(target, *by) if by else df.repartition(target)


def read_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log topic table, spread across cores when it arrives in few splits."""
    return spread(read_table(spark, data_dir, "log_records"), by=["topic", "partition", "offset"])


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned fact table; ``dt`` stays text, not a discovered date."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)
