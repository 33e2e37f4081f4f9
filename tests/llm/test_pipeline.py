"""The corpus pipeline on a small folder with odd rows.  All texts, people and
addresses are made up."""

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


def folder(spark, path, texts):
    rows = [(i, t, "en", "x", None if t is None else len(t)) for i, t in texts]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, words(500, 40))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_take_effect_and_clean_documents_stay(spark, tmp_path):
    base = words(1, 300)
    texts = [(i, words(100 + i, 60)) for i in range(20)]
    texts += [(30, base), (31, base), (32, base + " more"), (33, f"{words(7, 30)} {words(500, 40)}"),
              (34, f"{words(8, 30)} mail z@mail.example"), (35, None), (36, ""), (37, "")]
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder(spark, tmp_path, texts)).collect()}
    assert set(found) == {*range(20), 30, 34, 35, 36, 37}
    assert found[34]["text"].endswith("mail [EMAIL]") and found[35]["text"] == "" and found[3]["text"] == texts[3][1]
    assert all(r["n_tokens"] == len(r["tokens"]) // 4 for r in found.values())


@pytest.mark.parametrize("texts", [[], [(1, None)]])
def test_next_to_nothing(spark, tmp_path, texts):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, texts)).count() == len(texts)
