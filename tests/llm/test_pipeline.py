"""End-to-end test for the pipeline from documents to packed sequences."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import make_prose


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    # "grumbo" is an insult made up for the test.
    clean = {i: make_prose(100, i) for i in range(60)} | {
        60: make_prose(3_000, 60),
        None: make_prose(50, 61),
    }
    toxic = {
        i: " grumbo ".join(make_prose(20, i * 9 + n) for n in range(5))
        for i in range(100, 110)
    }
    duplicates = {
        200: clean[0].replace("a", "A"),
        201: clean[1] + " more",
        202: None,
        203: "",
    }
    texts = [*(clean | toxic | duplicates).items(), (2, clean[2])]
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": ["a", "b", None][i % 3],
            "score": "clash",
        }
        for i, (doc_id, text) in enumerate(texts)
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic)} for doc_id in range(108)
    ]
    for name, rows in (("documents", docs), ("labels", labels)):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")

    stage_dfs = []
    original_materialize = corpus_pipeline.materialize

    def materialize_and_record(df):
        stage_dfs.append(original_materialize(df))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_record)
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    stage_rows = [df.collect() for df in stage_dfs]
    assert all(row.asDict() in docs for rows in stage_rows for row in rows)
    non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in rows) for rows in stage_rows
    )
    assert non_toxic == Counter([*clean, *duplicates, 2])
    assert exact_deduped == non_toxic - Counter([0, 2, 202])
    assert near_deduped == exact_deduped - Counter([201])
    assert set(mixed) < set(near_deduped) and 1 < max(mixed.values()) <= 3
    assert Counter(chunk.doc_id for chunk in chunks if chunk.piece == 0) == mixed
    assert all(chunk.offset + chunk.length <= 1024 for chunk in chunks)
