"""Artist-side operators on hand-built rows."""

import math

from pyspark.sql import functions as F

from cadenza.operators import catalog, clustering, features, indexing
from cadenza.functions.vectors import squared_distance
from cadenza.plans.context import Stages


def test_user_artist_plays_counts_duplicate_songs_twice(spark):
    plays = spark.createDataFrame(
        [("U1", "S1", 10), ("U1", "S9", 4), ("U2", "S1", 1)],
        "user_id string, song_id string, play_count int")
    songs = spark.createDataFrame(
        [("T1", "S1", "A1", "x"), ("T2", "S1", "A1", "y")],
        "track_id string, song_id string, artist string, title string")
    rows = sorted(tuple(r) for r in catalog.user_artist_plays(plays, songs).collect())
    assert rows == [("U1", "A1", 20), ("U2", "A1", 2)]


def test_dense_indexes_start_at_zero(spark, tmp_path):
    ua = spark.createDataFrame([("U1", "A1", 10)], "user_id string, artist string, play_count long")
    idx = indexing.dense_indexes(spark, ua, str(tmp_path / "idx"))
    assert sorted(tuple(r) for r in idx.collect()) == [("artist", "A1", 0), ("user", "U1", 0)]


def test_dense_index_is_dense_and_sorted_over_many_partitions(spark, tmp_path):
    keys = spark.range(0, 5000, numPartitions=7).select(
        F.lit("user").alias("kind"), F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("key"))
    idx = indexing.dense_index(keys.union(keys), str(tmp_path / "idx"), 5)
    got = sorted((r.idx, r.key) for r in idx.collect())
    assert [k for _, k in got] == sorted(f"k{i:05d}" for i in range(5000))
    assert [i for i, _ in got] == list(range(5000))


def test_eligibility_top_three_and_vector(spark, tmp_path):
    ua = spark.createDataFrame(
        [("U1", a, 10) for a in ["A1", "A2", "A3", "A4"]] + [("U2", "A1", 5), ("U2", "A2", 1)],
        "user_id string, artist string, play_count long")
    eligible = catalog.eligible_listeners(ua, 3)
    assert {r.user_id for r in eligible.collect()} == {"U1"}
    top = features.top_artists_per_user(eligible, 3)
    assert [(r.rank, r.artist) for r in top.orderBy("rank").collect()] == [
        (1, "A1"), (2, "A2"), (3, "A3")]
    idx = indexing.index_of(indexing.dense_indexes(spark, ua, str(tmp_path / "i")),
                            "artist", "artist", "artist_idx")
    vec = features.user_artist_vectors(top, idx, 3).collect()
    assert [(r.user_id, r.features) for r in vec] == [("U1", [0.0, 1.0, 2.0])]
    ratings = indexing.encode_ratings(ua.where("user_id = 'U1' and artist = 'A1'"),
                                      indexing.dense_indexes(spark, ua, str(tmp_path / "j")))
    assert [tuple(r) for r in ratings.collect()] == [(0, 0, 10.0)]


def test_distance_is_sqrt_three(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [2.0, 3.0, 4.0])], "a array<double>, b array<double>")
    d = df.select(F.sqrt(squared_distance(F.col("a"), F.col("b")))).first()[0]
    assert math.isclose(d, math.sqrt(3))


def test_equal_vectors_get_one_row_each_and_ties_go_low(spark):
    vecs = spark.createDataFrame(
        [("U1", [1.0, 1.0]), ("U2", [1.0, 1.0]), ("U3", [0.0, 0.0])],
        "user_id string, features array<double>")
    centres = [(0, [0.0, 2.0]), (1, [2.0, 0.0]), (2, [5.0, 5.0])]
    out = clustering.assign_clusters(vecs, centres, ["user_id"]).collect()
    assert sorted((r.user_id, r.cluster_id) for r in out) == [("U1", 0), ("U2", 0), ("U3", 0)]


def test_kmeans_fit_is_a_fixed_point(spark):
    pts = [([float(x), float(y)],) for x, y in
           [(0, 0), (0, 1), (1, 0), (10, 10), (10, 11), (11, 10), (50, 0), (51, 1)]]
    vecs = spark.createDataFrame(pts, "features array<double>")
    centres = clustering.fit_kmeans(vecs, 3, 30)
    assigned = clustering.assign_clusters(vecs, centres).groupBy("cluster_id").agg(
        F.array(F.avg(F.col("features")[0]), F.avg(F.col("features")[1])).alias("mean"))
    by_id = dict(centres)
    for r in assigned.collect():
        assert all(math.isclose(a, b, rel_tol=1e-4, abs_tol=1e-9)
                   for a, b in zip(r.mean, by_id[r.cluster_id]))


def test_library_and_catalog_lists(spark):
    ua = spark.createDataFrame([("U1", "b", 1), ("U1", "A & B", 2), ("U1", "Zoë", 3)],
                               "user_id string, artist string, play_count long")
    lib = catalog.user_artist_library(ua).first()
    assert lib.artists == ["A & B", "Zoë", "b"]
    songs = spark.createDataFrame([("T2", "S2", "A", "x"), ("T1", "S1", "A", "y"), ("T1", "S1", "A", "y")],
                                  "track_id string, song_id string, artist string, title string")
    cat = catalog.artist_song_catalog(songs).first()
    assert [tuple(s) for s in cat.songs] == [("T1", "S1", "y"), ("T1", "S1", "y"), ("T2", "S2", "x")]


def test_skew_aware_join_equals_plain_join(spark):
    from cadenza.operators.sizing import hot_keys, skew_aware_join
    # One song holds half of the plays; the join must not change a row.
    plays = spark.range(0, 20000).select(
        F.when(F.col("id") % 2 == 0, F.lit("HOT")).otherwise(
            F.format_string("S%d", F.col("id") % 97)).alias("song_id"),
        (F.col("id") % 5).cast("int").alias("play_count"))
    songs = spark.createDataFrame(
        [("HOT", "T1"), ("HOT", "T2")] + [(f"S{i}", f"T{i}") for i in range(0, 97, 2)],
        "song_id string, track_id string")
    assert hot_keys(plays, "song_id") == ["HOT"]
    a = sorted(tuple(r) for r in skew_aware_join(plays, songs, "song_id").collect())
    b = sorted(tuple(r) for r in plays.join(songs, "song_id").collect())
    assert a == b
    assert sum(1 for r in a if r[0] == "HOT") == 2 * 10000


def test_decode_ids_inverts_the_index(spark, tmp_path):
    ua = spark.createDataFrame([("U1", "apple", 1), ("U2", "pear", 2)],
                               "user_id string, artist string, play_count long")
    idx = indexing.dense_indexes(spark, ua, str(tmp_path / "idx"))
    rows = spark.createDataFrame([(1,), (0,)], "artist_idx int")
    out = indexing.decode_ids(rows, idx, "artist", "artist_idx", "artist").collect()
    assert sorted((r.artist_idx, r.artist) for r in out) == [(0, "apple"), (1, "pear")]


def test_listener_stages_come_from_kept_ratings(spark, sf0001, capsys):
    s = Stages(spark, sf0001)
    rows = lambda df: sorted((r["user_id"], r["features"]) for r in df.collect())
    assert rows(s.user_vectors) == rows(features.user_artist_vectors(s.top_artists, s.artist_index))
    s.ratings.unionByName(s.rated.drop("cluster_id")).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Join" not in plan
