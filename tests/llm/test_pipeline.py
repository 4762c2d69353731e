"""The corpus pipeline from documents to token files, on a small corpus with planted copies."""

import corpus_pipeline
from revlens.llm.common import read


def test_pipeline_keeps_one_of_each_text(spark, sf001, scratch):
    tables = f"{scratch}/pipeline-tables"
    documents = read(spark, sf001, "documents")
    copies = documents.selectExpr("doc_id + 1000000 AS doc_id", *[c for c in documents.columns if c != "doc_id"])
    documents.unionByName(copies).write.parquet(f"{tables}/documents.parquet")
    for name in ("labels", "benchmark"):
        read(spark, sf001, name).write.parquet(f"{tables}/{name}.parquet")
    rows = sorted(corpus_pipeline.run(spark, tables).collect(), key=lambda r: r.doc_id)
    texts = {r.doc_id: r.text for r in documents.collect()}
    kept = [r.doc_id for r in rows]
    assert len(kept) > 20 and set(kept) <= set(texts)  # no copy stays beside its original
    assert len({texts[i] for i in kept}) == len(kept)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
