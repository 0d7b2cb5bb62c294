"""Predict which devices will launch the app again soon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 7
#: Activity is looked at over so many days back.
LOOK_BACK_DAYS = 14
#: Past days to learn from; the latest is as far back as the horizon, so that its outcome is known.
PAST_DAYS = 7
#: A group of few devices is drawn towards the rate of all, as if so many devices at that rate were in it.
PRIOR_DEVICES = 20


def return_forecast(launch_days: DataFrame, day: str) -> DataFrame:
    """``mid, score, returned`` for each device known by the end of ``day``.

    ``launch_days`` has ``mid``, ``dt`` and ``arrived``, the day on which the launch became known.  Devices are
    grouped by how long ago their last launch was and on how many days they launched
    lately.  The score is the share of such devices that came back after the same look at earlier days.
    """
    today = F.to_date(F.lit(day))
    each = launch_days.where("mid is not null").groupBy("mid", F.to_date("dt").alias("dt")).agg(F.min(F.to_date("arrived")).alias("arrived"))
    back = F.explode(F.array(*map(F.lit, [0, *range(HORIZON_DAYS, HORIZON_DAYS + PAST_DAYS)])))
    # Outcomes of earlier days count only as far as they were known on ``day``.
    seen = each.select("*", back.alias("back")).where((F.col("back") == 0) | (F.col("arrived") <= today))
    ago = F.date_diff(F.date_sub(today, F.col("back")), F.col("dt"))
    known = (F.col("ago") >= 0) & (F.col("arrived") <= F.date_sub(today, F.col("back")))
    looks = seen.withColumn("ago", ago).groupBy("mid", "back").agg(
        F.min(F.when(known, F.col("ago"))).alias("last"),
        F.count_if(known & (F.col("ago") < LOOK_BACK_DAYS)).alias("active"),
        F.bool_or(F.col("ago").between(-HORIZON_DAYS, -1)).alias("returned"),
    ).where("last is not null").withColumn("last", F.least("last", F.lit(LOOK_BACK_DAYS)))

    cells = looks.where("back > 0").groupBy("last", "active").agg(F.count("*").alias("n"), F.count_if("returned").alias("came"))
    overall = cells.agg(F.coalesce(F.sum("came") / F.sum("n"), F.lit(0.5)).alias("rate"))  # one row
    # There are at most (LOOK_BACK_DAYS + 1) squared groups.
    scored = looks.where("back = 0").join(F.broadcast(cells), ["last", "active"], "left").crossJoin(F.broadcast(overall))
    score = (F.coalesce("came", F.lit(0)) + PRIOR_DEVICES * F.col("rate")) / (F.coalesce("n", F.lit(0)) + PRIOR_DEVICES)
    return scored.select("mid", score.alias("score"), "returned")
