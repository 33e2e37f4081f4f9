"""Scoring, seed expansion and answers on hand-built factor tables."""


from cadenza.operators import factorization, recommend


def _factors(spark, rows):
    return spark.createDataFrame(rows, "cluster_id int, id int, features array<double>")


def _brute_top(users, items, k):
    out = {}
    for c, u, uf in users:
        scored = sorted(((-sum(a * b for a, b in zip(uf, af)), i) for c2, i, af in items if c2 == c))
        out[u] = [i for _, i in scored[:k]]
    return out


def test_top_k_by_dot_matches_brute_force(spark):
    users = [(0, u, [float((u + j) % 3), float((u * j) % 2)]) for u in range(20) for j in [1]]
    users = [(u % 2, u, [float((u + 1) % 3), float(u % 2), 0.5]) for u in range(20)]
    items = [(c, i, [float((i * 3 + c) % 4), float(i % 3), float(i % 2)])
             for c in (0, 1) for i in range(12)]
    top = factorization.top_k_by_dot(_factors(spark, users), _factors(spark, items), 5)
    got = {}
    for r in top.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.target_id)
    assert got == _brute_top(users, items, 5)


def test_expansion_keeps_best_score_and_removes_seed(spark):
    names = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "artist string, artist_idx int")
    top_users = spark.createDataFrame([(0, 0, 1, 10, 1.0), (0, 0, 2, 11, 1.0)],
                                      "cluster_id int, artist_idx int, rank int, user_idx int, score double")
    top_artists = spark.createDataFrame(
        [(0, 10, 1, 0, 9.0), (0, 10, 2, 1, 2.0), (0, 11, 1, 1, 5.0), (0, 11, 2, 2, 5.0)],
        "cluster_id int, user_idx int, rank int, artist_idx int, score double")
    out = recommend.expand_seed_artists(top_users, top_artists, names).orderBy("rank").collect()
    assert [(r.seed, r.rank, r.artist, r.score) for r in out] == [
        ("a", 1, "b", 5.0), ("a", 2, "c", 5.0)]


def test_seed_rejects_and_cluster_choice(spark):
    names = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "artist string, artist_idx int")
    reqs = spark.createDataFrame(
        [(1, "u", ["a", "b"]), (2, "u", ["a", "b", "zz"]), (3, "u", ["c", "c", "c"]),
         (4, "u", ["a", "b", "c", "a"])], "msg_offset long, user_id string, items array<string>")
    ok, bad = recommend.choose_seed_clusters(reqs, names, [(0, [0.0, 0.0, 0.0]), (1, [2.0, 2.0, 2.0])])
    assert sorted((r.msg_offset, r.reason) for r in bad.collect()) == [
        (1, "too_few_seeds"), (2, "unknown_artist")]
    assert sorted((r.msg_offset, r.cluster_id) for r in ok.collect()) == [(3, 1), (4, 0)]


def test_existing_user_without_factors_is_rejected(spark):
    top = spark.createDataFrame([("u1", 1, "a", 1.0)], "user_id string, rank int, artist string, score double")
    reqs = spark.createDataFrame([(1, "u1"), (2, "u10"), (3, "u1")], "msg_offset long, user_id string")
    ans, rej = recommend.recommend_existing_users(reqs, top)
    assert sorted(r.msg_offset for r in ans.collect()) == [1, 3]
    assert [(r.msg_offset, r.reason) for r in rej.collect()] == [(2, "no_factors")]


def test_farthest_and_nearest_differ(spark):
    rows = [(f"T{i:02d}", 0, float(i)) for i in range(12)]
    assigned = spark.createDataFrame(rows, "track_id string, cluster_id int, distance double")
    ranked = recommend.farthest_songs_per_cluster(assigned, 10)
    far = [r.track_id for r in ranked.where("order_by = 'farthest'").orderBy("rank").collect()]
    near = [r.track_id for r in ranked.where("order_by = 'nearest'").orderBy("rank").collect()]
    assert far == [f"T{i:02d}" for i in range(11, 1, -1)]
    assert near == [f"T{i:02d}" for i in range(10)]


def test_kafka_response_records_shape(spark):
    from cadenza.streaming.requests import kafka_response_records
    resp = spark.createDataFrame([("SongRecoResponse", "u1", "T1<SEP>T2", "rq-1")],
                                 "topic string, msg_key string, msg_value string, request_id string")
    rec = kafka_response_records(resp).first()
    assert (rec.topic, rec.key, rec.value) == ("SongRecoResponse", "u1", "T1<SEP>T2")
    assert [(h.key, bytes(h.value)) for h in rec.headers] == [("request_id", b"rq-1")]
