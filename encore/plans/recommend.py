"""Songs that a user has not played yet and may like, from what users with like taste play."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.config import checkpoint_root
from encore.operators.events import plays
from encore.operators.keys import dense_key
from encore.operators.ranking import top_n_per_group
from encore.sources import tables

FACTORS = 16
TASTES = 32  # groups of users that share a list of songs to choose from
CHOICE = 100  # unplayed songs, at least, that a user's best ones are chosen from
_NUMBER_BITS = 12


def _numbered(values: DataFrame, name: str, number: str) -> DataFrame:
    """``values`` with a number each, as factor models take them; the same for any partitioning."""
    hashed = F.xxhash64(name)
    return dense_key(values, number, [hashed, F.col(name)], F.shiftright(hashed, 64 - _NUMBER_BITS)).withColumn(number, F.col(number).cast("int"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x * y).cast("double")), F.lit(0.0), lambda s, x: s + x)


def recommend(heard: DataFrame, count: int) -> DataFrame:
    """``(user_id, rank, song_id, score)``: for every user in ``heard (user_id, song_id, n)`` the ``count`` best songs that they did not play.

    Rows with a null ``song_id`` only name users.  Songs that nobody played are never recommended.

    Implicit matrix factorisation gives users and songs factors whose product is the user's liking.  It is not worked out for
    every user and song: users are grouped by taste, songs are ranked for each group's mean taste, and a user chooses among as
    many of the first songs as they have played, and ``CHOICE`` more.  So there are always enough that are new to them.
    A user without any song gets the mean taste of all.
    """
    spark = heard.sparkSession
    checkpoint_root(spark)
    heard = heard.checkpoint()
    users = _numbered(heard.select("user_id").distinct(), "user_id", "user")
    songs = _numbered(heard.select("song_id").where("song_id is not null").distinct(), "song_id", "song")
    rated = heard.join(users, "user_id").join(songs, "song_id").select("user", "song", F.col("n").cast("float").alias("n")).checkpoint()
    if rated.isEmpty():
        return heard.select("user_id", F.lit(0).alias("rank"), "song_id", F.lit(0.0).alias("score")).limit(0)
    blocks = max(10, int(spark.conf.get("spark.sql.shuffle.partitions")))
    model = ALS(userCol="user", itemCol="song", ratingCol="n", implicitPrefs=True, rank=FACTORS, seed=1, numUserBlocks=blocks, numItemBlocks=blocks).fit(rated)

    mean = model.userFactors.select(*[F.avg(F.col("features")[i]) for i in range(FACTORS)]).first()
    played = rated.groupBy(F.col("user").alias("id")).agg(F.count(F.lit(1)).alias("played"))
    taste = F.coalesce("features", F.array(*[F.lit(m) for m in mean]).cast("array<float>")).alias("taste")
    tastes = users.withColumnRenamed("user", "id").join(model.userFactors, "id", "left").join(played, "id", "left")
    tastes = tastes.select("id", "user_id", taste, F.coalesce("played", F.lit(0)).alias("played")).withColumn("vector", array_to_vector("taste")).checkpoint()
    grouping = KMeans(k=TASTES, seed=1, featuresCol="vector", predictionCol="group").fit(tastes)

    centres = [F.struct(F.lit(i).alias("group"), _dot(F.col("features"), F.array(*[F.lit(float(x)) for x in c])).alias("liking")) for i, c in enumerate(grouping.clusterCenters())]
    liked = model.itemFactors.select(F.col("id").alias("song"), F.explode(F.array(*centres)).alias("l")).select("song", "l.*")
    longest = tastes.agg(F.max("played")).first()[0] + 2 * CHOICE
    listed = top_n_per_group(liked, ["group"], longest, [F.desc("liking"), F.col("song")], ["song"], rank_col="place")
    listed = listed.select("group", "song", F.floor((F.col("place") - 1) / CHOICE).alias("page")).join(model.itemFactors.withColumnsRenamed({"id": "song", "features": "of_song"}), "song")

    pages = F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("played") / CHOICE))).alias("page")
    choosing = grouping.transform(tastes).select(F.col("id").alias("user"), "user_id", "taste", "group", pages)
    scored = choosing.join(listed, ["group", "page"]).select("user", "user_id", "song", _dot(F.col("taste"), F.col("of_song")).alias("score"))
    fresh = scored.join(rated, ["user", "song"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "song")
    chosen = fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return chosen.join(songs, "song").select("user_id", "rank", "song_id", "score")


def song_recommendations(spark: SparkSession, source_dir: str, count: int = 10) -> DataFrame:
    """Ten catalogue songs for each user that they have not played, best first.

    A play belongs to the catalogue song of exactly its title and artist name; of several, to the one with the smallest id.
    """
    heard = plays(tables.listen_log(spark, source_dir), columns=["user_id", "artist", "song"]).groupBy("user_id", "artist", "song").agg(F.count(F.lit(1)).alias("n"))
    songs = tables.song_catalog(spark, source_dir).groupBy(F.col("artist_name").alias("artist"), F.col("title").alias("song")).agg(F.min("song_id").alias("song_id"))
    return recommend(heard.join(songs, ["artist", "song"], "left").groupBy("user_id", "song_id").agg(F.sum("n").alias("n")), count)
