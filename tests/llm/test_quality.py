from timberline.llm.quality import LEAST_SCORE, score_quality


def test_scores_agree_with_hand_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").withColumnRenamed("quality", "good")
    scored = score_quality(spark.read.parquet(f"{sf001}/documents.parquet")).join(labels, "doc_id").collect()
    right = sum((r.quality >= LEAST_SCORE) == (r.good == 1) for r in scored)
    assert right / len(scored) > 0.97


def test_odd_texts(docs):
    table = docs([None, "", "two words"], extra="kept").withColumnRenamed("extra", "quality")
    rows = score_quality(table).orderBy("doc_id").collect()
    assert [r.quality for r in rows[:2]] == [1.0, 1.0] and 0 <= rows[2].quality <= 1
    assert score_quality(docs([])).count() == 0
