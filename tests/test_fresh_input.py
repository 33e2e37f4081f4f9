"""A job reads its input anew each time, and tables may be folders."""

import os
import shutil

from cadenza.plans import artists, ingest
from cadenza.sources.tables import read_table, read_table_stream


def test_second_call_sees_changed_input(spark, sf0001, tmp_path):
    for name in ("catalog_lines", "play_lines"):
        shutil.copyfile(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    plays = spark.read.parquet(os.path.join(sf0001, "play_lines.parquet"))
    before = artists.user_artist_plays(spark, str(tmp_path)).count()
    kept = ingest.ingest_play_counts(spark, str(tmp_path)).count()
    few = plays.limit(50).toPandas()
    few.to_parquet(tmp_path / "play_lines.parquet")
    assert artists.user_artist_plays(spark, str(tmp_path)).count() < before
    assert ingest.ingest_play_counts(spark, str(tmp_path)).count() <= 50 < kept


def test_no_table_stays_cached(spark, sf0001):
    artists.user_artist_vectors(spark, sf0001).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "request_messages").repartition(3).write.parquet(str(tmp_path / "request_messages.parquet"))
    shutil.copyfile(os.path.join(sf0001, "track_clicks.parquet"), tmp_path / "request_messages_old.parquet")
    got = read_table_stream(spark, str(tmp_path), "request_messages")
    query = got.writeStream.format("memory").queryName("folder_rows").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_rows").count() == read_table(spark, sf0001, "request_messages").count()
