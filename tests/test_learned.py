"""Models of users on made-up logs in which the answer is plain."""

from encore.operators.ranking import median_per_group
from encore.plans.learned import churn_prediction, user_taste_clusters
from pyspark.sql import functions as F

from tests.conftest import data_dir

DAY = 86_400_000
SCHEMA = "ts long, user_id string, session_id long, page string, level string, status int, artist string, song string, log_file string, file_time timestamp"


def write_log(spark, folder, rows):
    full = [(ts, user, 1, page, "free", status, artist, "song", "f", None) for ts, user, page, status, artist in rows]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{folder}/listen_log.parquet")
    return str(folder)


def test_users_with_failures_cancel(spark, tmp_path):
    rows = []
    for user in range(60):
        troubled, end = user % 3 == 0, 70 if user % 6 else 14 + user % 40
        for day in range(end):
            rows.append((day * DAY + user, str(user), "NextSong", 200, "a"))
            if troubled and day > end - 12:
                rows += [(day * DAY + user + i, str(user), "Error", 404, None) for i in range(1, 6)]
        if user % 6 == 0:
            rows.append((end * DAY, str(user), "Cancel Done", 200, None))
    found = {int(r.user_id): r.churn_probability for r in churn_prediction(spark, write_log(spark, tmp_path, rows)).collect()}
    assert set(found) == {u for u in range(60) if u % 6}
    assert min(p for u, p in found.items() if u % 3 == 0) > max(p for u, p in found.items() if u % 3)


def test_users_with_like_habits_share_a_cluster(spark, tmp_path):
    rows = [(day * DAY + (user % 2) * DAY // 2 + user, str(user), "NextSong", 200, "ab"[user % 2]) for user in range(20) for day in range(10)]
    found = {int(r.user_id): r for r in user_taste_clusters(spark, write_log(spark, tmp_path, rows), k=2).collect()}
    assert len(found) == 20 and {r.plays for r in found.values()} == {10}
    assert len({found[u].cluster for u in range(0, 20, 2)}) == len({found[u].cluster for u in range(1, 20, 2)}) == 1
    assert found[0].cluster != found[1].cluster


def test_empty_log(spark, tmp_path):
    folder = write_log(spark, tmp_path, [])
    assert churn_prediction(spark, folder).collect() == user_taste_clusters(spark, folder).collect() == []


def test_median_per_group(spark):
    rows = [("a", 1.0), ("a", 1.0), ("a", 7.5), ("a", 9.0), ("b", 3.25), ("b", None), ("c", None), ("d", 2.0), ("d", 2.1), ("d", 2.2)]
    found = median_per_group(spark.createDataFrame(rows, "g string, v double"), "g", "v", F.floor("v"), "m").collect()
    assert {r.g: r.m for r in found} == {"a": 4.25, "b": 3.25, "d": 2.1}


def reads_files(rows):
    return "FileScan" in rows._jdf.queryExecution().executedPlan().toString()


def test_chances_are_given_without_reading_the_log_again(spark):
    assert not reads_files(churn_prediction(spark, data_dir("sf0.001")))


def test_users_are_grouped_without_reading_the_log_again(spark):
    assert not reads_files(user_taste_clusters(spark, data_dir("sf0.001")))
