"""The stages on rows that the test makes up, with repeated ids and clashing column names."""

import random

import corpus_pipeline
from playstar.llm import bagminhash

CLASHES = ["toxicity", "kept", "spans", "n_bytes", "n_removed", "_size", "_target", "_source", "_copy"]


def _table(spark, rows):
    names = ", ".join(f"{name} int" for name in CLASHES)
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), *range(len(CLASHES))) for i, t, s in rows],
                                 f"doc_id long, text string, lang string, source string, n_chars long, {names}")


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    rng = random.Random(3)
    text = lambda: " ".join(str(rng.randrange(10 ** 9)) for _ in range(60))
    a, b, c = text(), text(), text()
    rows = [(1, a, "x"), (7, a, "x"), (7, b, "x"), (9, b + " end", "x"), (None, c, "x"), (None, c, "x"), (5, None, "x")]
    docs = _table(spark, rows)
    found = bagminhash.near_duplicates(docs).collect()
    assert sorted(map(str, ((r.doc_id, r.class_id) for r in found))) == sorted(map(str, [
        (1, 1), (7, 1), (7, 7), (9, 7), (None, None), (None, None), (5, 5)]))
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert len(left) == 4 and sum(r.text == a for r in left) == 1 and sum(r.text == c for r in left) == 1
    assert sum((r.text or "").startswith(b) for r in left) == 1


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    rng = random.Random(4)
    text = lambda: " ".join(str(rng.randrange(10 ** 9)) for _ in range(30))
    docs = _table(spark, [*((i, text(), "ab"[i % 2]) for i in range(40)), (90, None, None), (91, "", "a")])
    spark.createDataFrame([(i, 0) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        rows = out.collect()
        assert {tuple(r[c] for c in CLASHES) for r in rows} == {tuple(range(len(CLASHES)))}, name
        if name != "source mix":
            assert len(rows) == 42, name
