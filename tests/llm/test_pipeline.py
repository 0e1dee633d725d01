"""Stages of the corpus pipeline on repeated ids and awkward column names; all texts are made up for the test."""

import random

import pytest

import corpus_pipeline


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    return [words(rng, 70) for _ in range(6)]


def made(spark, rows):
    schema = "doc_id long, text string, lang string, n_chars int, kept string, row_id long, row_key string, text_left int"
    return spark.createDataFrame([(k, t, lang, len(t or ""), "own", 77, "mine", 5) for k, t, lang in rows], schema)


@pytest.mark.parametrize("ids", [(1, 2, 3, 4), (1, 2, 2, None)])
def test_stages_keep_rows_and_columns(spark, texts, tmp_path, ids):
    shared = texts[3] + " " + texts[0]
    rows = list(zip(ids, [texts[0], shared, "12 345", texts[1]], ["en"] * 4))
    docs = made(spark, rows)
    spark.createDataFrame([(9, texts[1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == made(spark, rows).columns, name
    got = {r.text: r for r in docs.collect()}
    assert set(got) == {texts[0], texts[3] + " "}
    assert all((r.kept, r.row_id, r.row_key, r.text_left) == ("own", 77, "mine", 5) and r.n_chars == len(t) for t, r in got.items())


def test_one_bad_row_does_not_take_its_namesake(spark, texts):
    docs = made(spark, [(1, texts[0], "en"), (1, "12 345", "en"), (2, None, "en")])
    assert [r.text for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [texts[0]]
