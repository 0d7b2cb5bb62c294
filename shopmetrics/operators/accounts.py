"""The people behind devices and accounts: groups of devices tied together by shared users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.session import shared_dir


def linked_accounts(launches: DataFrame) -> DataFrame:
    """Every ``mid`` with the least one it is tied to over any number of shared ``uid``, and the size of its group.

    In each turn every group joins the least group that it shares a user with, until
    no user has two groups.  Groups shrink to single rows, so later turns
    handle few of them.  Null and empty users tie nothing.
    """
    shared_dir(launches.sparkSession)  # checkpoints go there
    pairs = launches.select("mid", "uid").where("mid is not null").distinct().checkpoint()
    members = pairs.select("mid", F.col("mid").alias("group_id")).distinct()
    ties = pairs.where("uid <> ''").select(F.col("mid").alias("group_id"), "uid")
    while True:
        least = ties.groupBy("uid").agg(F.min("group_id").alias("least"))
        moves = ties.join(least, "uid").groupBy("group_id").agg(F.min("least").alias("to")).where("to < group_id").checkpoint()
        if moves.isEmpty():
            break
        members = _moved(members, moves).checkpoint()
        ties = _moved(ties, moves).distinct().checkpoint()
    sizes = members.groupBy("group_id").agg(F.count("*").alias("devices"))
    users = ties.groupBy("group_id").agg(F.count("*").alias("users"))
    counted = sizes.join(users, "group_id", "left").select("group_id", "devices", F.coalesce("users", F.lit(0)).cast("long").alias("users"))
    return members.join(counted, "group_id").select("mid", "group_id", "devices", "users")


def _moved(rows: DataFrame, moves: DataFrame) -> DataFrame:
    others = [c for c in rows.columns if c != "group_id"]
    return rows.join(moves, "group_id", "left").select(F.coalesce("to", "group_id").alias("group_id"), *others)
