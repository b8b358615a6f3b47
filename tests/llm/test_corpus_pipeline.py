"""Each stage of the corpus pipeline on odd rows, an empty table and a clashing column."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

ITEM = "A baker in the old town sells 24 loaves of bread each morning and 12 cakes each afternoon, so how many things does he sell?"
GOOD = "The river had risen in the night, and the people of the village carried their boats up to the road before breakfast. "
TEXTS = [
    (1, GOOD * 3 + "They waited there until noon."), (2, GOOD * 3 + "They waited there until noon."), (3, None), (4, ""),
    (5, f"{GOOD} {ITEM} {GOOD}"), (6, GOOD + "Her made-up password: hunter2hunter2 was written on the door of the mill by the bridge."),
    (None, "A short note about nothing in particular."),
]


@pytest.fixture
def root(spark, tmp_path):
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def table(spark, rows):
    rows = [(i, t, "en", "web", len(t or ""), "kept") for i, t in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, quality string")


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage(spark, root, name, stage):
    docs = table(spark, TEXTS)
    result = stage(spark, docs, root)
    rows = {r.doc_id: r for r in result.collect()}
    gone = {"near duplicates": {2}, "benchmark decontamination": {5}}.get(name, set())
    assert set(rows) == {i for i, _ in TEXTS} - gone
    assert {r.quality for r in rows.values()} == {"kept"}
    if name != "token ids":
        assert result.schema == docs.schema or result.columns == docs.columns
    if name == "secret scan":
        assert "hunter2" not in rows[6].text and rows[3].text is None and rows[1].text == TEXTS[0][1]
        assert rows[6].n_chars == len(rows[6].text)
    assert stage(spark, docs.limit(0), root).count() == 0
