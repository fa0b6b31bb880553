"""Recommendations from made-up listening, in which tastes are plain."""

import random
from collections import Counter, defaultdict

from encore.plans.recommend import recommend, song_recommendations
from tests.conftest import data_dir

SCHEMA = "user_id string, song_id string, n long"


def test_unplayed_songs_of_the_own_taste(spark):
    draw = random.Random(1)
    rows, held_out = [], defaultdict(set)
    for user in range(120):
        # Four camps that share no song; the first has most users, so its songs are the most popular ones.
        camp = max(0, user % 6 - 2)
        for song in range(60):
            if draw.random() < 0.5:
                if draw.random() < 0.2:
                    held_out[str(user)].add(f"{camp}-{song}")
                else:
                    rows.append((str(user), f"{camp}-{song}", draw.randint(1, 5)))
    rows += [("everything", f"{camp}-{song}", 1) for camp in range(4) for song in range(60) if (camp, song) != (3, 7)]
    rows.append(("nothing known", None, 4))
    played = {(u, s) for u, s, _ in rows}
    found = defaultdict(list)
    for r in sorted(recommend(spark.createDataFrame(rows, SCHEMA), 10).collect(), key=lambda r: r.rank):
        found[r.user_id].append(r.song_id)
    assert found.pop("everything") == ["3-7"]
    assert len(found) == 121 and all(len(set(songs)) == 10 for songs in found.values())
    assert not [(u, s) for u, songs in found.items() for s in songs if (u, s) in played]
    popular = [s for s, _ in Counter(s for _, s, _ in rows if s).most_common()]
    hits = sum(len(held_out[u] & set(songs)) for u, songs in found.items())
    plain = sum(len(held_out[u] & set([s for s in popular if (u, s) not in played][:10])) for u in found)
    assert hits > 1.3 * plain


def test_no_plays(spark):
    assert recommend(spark.createDataFrame([], SCHEMA), 10).collect() == []
    assert recommend(spark.createDataFrame([("u", None, 1)], SCHEMA), 10).collect() == []


def test_the_log_is_not_read_again_for_the_result(spark):
    found = song_recommendations(spark, data_dir("sf0.01"))
    assert "FileScan" not in found._jdf.queryExecution().executedPlan().toString()
