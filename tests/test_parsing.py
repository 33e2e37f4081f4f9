"""Raw line parsers: well-formed lines plus the odd cases."""

from pyspark.sql import functions as F

from cadenza.functions.text import xml_escape, xml_unescape
from cadenza.sources import lines


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_song_line_parses_all_fields(spark):
    songs, rejects = lines.ingest_song_catalog(_lines(spark, [
        "TRAAAAW128F429D538<SEP>SOMZWCG12A8C13C480<SEP>Casual<SEP>I Didn't Mean To"]))
    assert [tuple(r) for r in songs.collect()] == [
        ("TRAAAAW128F429D538", "SOMZWCG12A8C13C480", "Casual", "I Didn't Mean To")]
    assert rejects.count() == 0


def test_bad_song_lines_are_rejected(spark):
    raw = ["b80344d063b5ccb3212f76538f3d9e43d87dca9e,1",
           "T1<SEP>S1<SEP>A<SEP>",          # empty title
           "T1<SEP>S1<SEP>A",               # three fields
           "",                              # empty line
           "T1<SEP>S1<SEP> A <SEP>t<SEP>x"]  # fifth field is ignored, spaces kept
    songs, rejects = lines.ingest_song_catalog(_lines(spark, raw))
    assert [tuple(r) for r in songs.collect()] == [("T1", "S1", " A ", "t")]
    assert sorted(r.raw for r in rejects.collect()) == sorted(raw[:4])
    assert {r.reason for r in rejects.collect()} == {"too_few_fields"}


def test_play_lines_split_at_everything_but_ascii_word_characters(spark):
    # Made-up lines, one for each delimiter tried.
    others = [chr(c) for c in range(256) if not (chr(c).isascii() and (chr(c).isalnum() or c == 95))] + ["\u0663", "\u4e2d", "\U0001f600"]
    plays, rejects = lines.ingest_play_counts(_lines(spark, [f"u_{i}{d}S{d}7" for i, d in enumerate(others)]))
    assert sorted(tuple(r) for r in plays.collect()) == sorted((f"u_{i}", "S", 7) for i in range(len(others)))
    assert rejects.count() == 0


def test_play_lines(spark):
    raw = ["b80344d063b5ccb3212f76538f3d9e43d87dca9e\tTRAAAAW128F429D538\t1",
           "u1\ts1\t12.5", "u2 s2 3\r", "u3\ts3\tx", "u4\ts4\t", "guest-ab\ts5\t2",
           "u5\ts5\t99999999999"]
    plays, rejects = lines.ingest_play_counts(_lines(spark, raw))
    assert sorted(tuple(r) for r in plays.collect()) == sorted([
        ("b80344d063b5ccb3212f76538f3d9e43d87dca9e", "TRAAAAW128F429D538", 1),
        ("u1", "s1", 12), ("u2", "s2", 3)])
    assert sorted((r.raw, r.reason) for r in rejects.collect()) == sorted([
        ("u3\ts3\tx", "bad_count"), ("u4\ts4\t", "too_few_fields"),
        ("guest-ab\ts5\t2", "bad_count"), ("u5\ts5\t99999999999", "bad_count")])


def test_vocabulary_ids_start_at_one(spark):
    vocab = lines.ingest_vocabulary(_lines(spark, ["the,a,,Zoë,"]))
    assert sorted(tuple(r) for r in vocab.collect()) == [(1, "the"), (2, "a"), (4, "Zoë")]


def test_vocabulary_fails_on_repeated_id(spark):
    vocab = lines.ingest_vocabulary(_lines(spark, ["a,b", "c"]))
    try:
        vocab.collect()
    except Exception as e:
        assert "vocabulary word id occurs twice" in str(e)
    else:
        raise AssertionError("a repeated word id must fail")


def test_lyrics_lines(spark):
    vocab = lines.ingest_vocabulary(_lines(spark, ["the,cat,sat"]))
    raw = ["TRAAAAV128F421A322,4623710,1:6",
           "T2,9,1:2,2:3,",          # trailing comma is ignored
           "T3,9,1:x",               # bad pair
           "T4,9,1:1,77:2",          # unknown word
           "T5,9",                   # no pairs: nothing, not a reject
           "T6,9,1:2:3",             # three parts are a bad pair
           "T2,9,1:2,2:3,"]          # a repeated line contributes again
    rows, rejects = lines.ingest_lyrics(_lines(spark, raw), vocab)
    assert sorted(tuple(r) for r in rows.collect()) == sorted([
        ("TRAAAAV128F421A322", 1, 6), ("T2", 1, 2), ("T2", 2, 3), ("T2", 1, 2), ("T2", 2, 3)])
    assert sorted((r.raw, r.reason) for r in rejects.collect()) == [
        ("T3,9,1:x", "bad_pair"), ("T4,9,1:1,77:2", "unknown_word"), ("T6,9,1:2:3", "bad_pair")]


def test_xml_codec_round_trip(spark):
    names = ["A & B", "<Zoë>", "it's \"q\"", "&amp;", "かな"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    back = df.select(xml_unescape(xml_escape(F.col("s"))).alias("s")).collect()
    assert [r.s for r in back] == names
    refs = spark.createDataFrame([("&#233;&#x3042;&lt;&amp;lt;",)], "s string")
    assert refs.select(xml_unescape(F.col("s"))).first()[0] == "éあ<&lt;"


def test_text_files_round_trip_through_the_catalog_parser(spark, tmp_path):
    from cadenza.sources.tables import read_text_lines
    # Invented catalog lines, written as a plain text file.
    raw = ["T1<SEP>S1<SEP>A & B<SEP>Zoë", "T2<SEP>S2<SEP>C", "T3<SEP>S3<SEP>D<SEP>x<SEP>y"]
    path = tmp_path / "catalog.txt"
    path.write_text("\n".join(raw) + "\n", encoding="utf-8")
    songs, rejects = lines.ingest_song_catalog(read_text_lines(spark, str(path)))
    assert sorted(tuple(r) for r in songs.collect()) == [
        ("T1", "S1", "A & B", "Zoë"), ("T3", "S3", "D", "x")]
    assert [r.raw for r in rejects.collect()] == ["T2<SEP>S2<SEP>C"]
