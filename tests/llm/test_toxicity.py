"""The classifier chain on documents it hasn't seen.  The insults are made up for the test."""

import os
import random

from trendstream.llm.toxicity import learn_toxicity, toxicity, without_toxic


def test_finds_toxic_documents_and_keeps_the_others(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(3, 9))) for _ in range(500)]
    rows, labels = [], []
    for i in range(900):
        toxic = i % 6 == 0
        text = rng.choices(words, k=60) + ["Zorp" + rng.choice(["ish", "er", "", "ly"])] * toxic
        rng.shuffle(text)
        rows.append((i, " ".join(text), 1.0, 2))
        if i < 600:
            labels.append((i, 1, int(toxic)))
    rows += [(None, None, None, None), (2000, "", 0.0, 0), rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic double, row int")
    kept = without_toxic(docs, spark.createDataFrame(labels + [(1, None, None), (5555, 0, 1)], "doc_id long, quality int, toxic int"))
    assert kept.schema == docs.schema
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == sorted([-1, 1, 2000, *(i for i in range(900) if i % 6)])


def test_without_labels_every_document_stays(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert without_toxic(docs, labels).count() == 2
    assert without_toxic(docs.limit(0), labels).count() == 0


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    chain = learn_toxicity(docs, labels.where("doc_id % 4 != 0"))
    scored = toxicity(docs, chain).selectExpr("row.doc_id", "toxic > 0.5 AS found").join(labels.where("doc_id % 4 = 0"), "doc_id")
    counts = {(r.found, r.toxic): r["count"] for r in scored.groupBy("found", "toxic").count().collect()}
    assert counts[True, 1] / (counts[True, 1] + counts.get((False, 1), 0)) > 0.7
    assert counts.get((True, 0), 0) / counts[False, 0] < 0.02
