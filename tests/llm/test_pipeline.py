"""The corpus pipeline over a small folder of tables."""

from __future__ import annotations

import random

from corpora import corpus, sentence, table

import corpus_pipeline


def test_stages_pass_on_documents_and_end_with_tokens(spark, tmp_path):
    r = random.Random(9)
    prose = [" ".join(w for x in sentence(r, 80).split() for w in ("the", x)) for _ in range(12)]
    item = " ".join(prose[7].split()[20:60])
    # 0-11 prose, 12 a copy, 13 with a test item, then odd rows.
    rows = list(enumerate([*prose, prose[2], f"{prose[11]} {item} {sentence(r, 30)}"])) + [(i and i + 100, t) for i, t in corpus()]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    ids = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {0, 1, 2, 3, 4, 5, 6, 8, 9, 10, 11} <= ids and not {7, 12} & ids
