"""Models of users, learnt from the activity log: who may cancel, and who listens alike.

The log is reduced to one row per user (and week) before a model sees it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import checkpoint_root
from encore.functions.calendar import MILLIS_PER_DAY
from encore.operators.events import PLAY_PAGE, plays, signed_in_events
from encore.sources import tables

CANCELLED_PAGE = "Cancel Done"
WEEKS_SEEN = 4  # that a user is judged by
CLUSTERS = 8
_ARTIST_GROUPS = 32


def weekly_activity(log: DataFrame) -> DataFrame:
    """``(user_id, week, features, cancelled, cancels_next)``: what a user did in a week and the ones before it.

    Weeks are counted back from the log's last event, so that the last one, 0, is whole.
    ``cancelled`` tells whether the user had cancelled by the end of the week, ``cancels_next`` whether they did in the next.
    """
    events = signed_in_events(log, ["user_id", "ts", "page", "status", "level"]).where("ts is not null")
    last = log.agg(F.max("ts")).first()[0] or 0
    begun = F.least(F.floor((F.col("ts") - last) / (7 * MILLIS_PER_DAY)), F.lit(-1)).cast("int")  # the last event belongs to the last week
    counts = {
        "events": F.count(F.lit(1)),
        "plays": F.count_if(F.col("page") == PLAY_PAGE),
        "failures": F.count_if(F.col("status") >= 400),
        "paid": F.count_if(F.col("level") == "paid"),
    }
    # The page that cancels is no feature: it is what is to be foretold.
    known = events.where(~F.coalesce(F.col("page").startswith("Cancel"), F.lit(False)))
    weekly = known.groupBy("user_id", begun.alias("of")).agg(*[c.alias(n) for n, c in counts.items()])
    ages = F.explode(F.sequence(F.lit(0), F.lit(WEEKS_SEEN - 1))).alias("age")
    seen = weekly.select("*", ages).withColumn("week", F.col("of") + F.col("age") + 1).where("week <= 0")
    features = [F.log1p(F.coalesce(F.sum(F.when(F.col("age") == age, F.col(n))), F.lit(0))).alias(f"{n}_{age}") for n in counts for age in range(WEEKS_SEEN)]
    left = events.where(F.col("page") == CANCELLED_PAGE).groupBy("user_id").agg((F.min(begun) + 1).alias("left"))
    rows = seen.groupBy("user_id", "week").agg(*features).join(left, "user_id", "left")
    vector = array_to_vector(F.array(*[f"{n}_{age}" for n in counts for age in range(WEEKS_SEEN)]))
    reached = lambda w: F.coalesce(F.col("left") <= w, F.lit(False))
    return rows.select("user_id", "week", vector.alias("features"), reached(F.col("week")).alias("cancelled"), reached(F.col("week") + 1).cast("double").alias("cancels_next"))


def churn_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(user_id, churn_probability)``: each recent user's chance of cancelling within a week of the log's end.

    Learnt from earlier weeks, each by what was known then.  Users who cancelled, or did nothing in the
    last four weeks, have no row.  Without earlier weeks the probability is null.
    """
    checkpoint_root(spark)
    weeks = weekly_activity(tables.listen_log(spark, source_dir)).where("not cancelled").checkpoint()  # learning reads them several times
    now, earlier = weeks.where("week = 0"), weeks.where("week < 0")
    if earlier.isEmpty():
        return now.select("user_id", F.lit(None).cast("double").alias("churn_probability"))
    model = LogisticRegression(labelCol="cancels_next", regParam=0.01, maxIter=50).fit(earlier)
    return model.transform(now).select("user_id", vector_to_array("probability")[1].alias("churn_probability"))


def user_taste_clusters(spark: SparkSession, source_dir: str, k: int = CLUSTERS) -> DataFrame:
    """``(user_id, cluster, plays)``: at most ``k`` groups of users who play like artists at like times.

    A user is described by the shares of their plays in each part of the day, at weekends, and among groups of artists.
    """
    checkpoint_root(spark)
    p = plays(tables.listen_log(spark, source_dir), columns=["user_id", "ts", "artist"]).where("ts is not null")
    day = F.floor(F.col("ts") / MILLIS_PER_DAY)
    part = F.floor(F.pmod("ts", F.lit(MILLIS_PER_DAY)) * 6 / MILLIS_PER_DAY)
    artists = F.pmod(F.xxhash64("artist"), F.lit(_ARTIST_GROUPS))
    share = lambda c: F.avg(F.when(c, 1.0).otherwise(0.0))
    # The first day of the epoch was a Thursday.
    shares = [*[share(part == i) for i in range(6)], share(F.pmod(day + 3, F.lit(7)) >= 5), *[share(artists == i) for i in range(_ARTIST_GROUPS)]]
    users = p.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"), array_to_vector(F.array(*shares)).alias("features")).sortWithinPartitions("user_id").checkpoint()
    if users.isEmpty():
        return users.select("user_id", F.lit(0).alias("cluster"), "plays")
    model = KMeans(k=k, seed=1, predictionCol="cluster").fit(users)
    return model.transform(users).select("user_id", "cluster", "plays")
