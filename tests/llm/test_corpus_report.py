"""The corpus pipeline on small stored tables, and the report of what its stages leave."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import prose


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: plain prose, copies, a benchmark passage, an address, null and empty texts, and rare groups."""
    root = str(tmp_path_factory.mktemp("tables"))
    texts = [prose(i, 80) for i in range(40)] + [prose(1, 80)] * 3 + [prose(900, 40), prose(60, 80) + " write to someone@example.org", None, ""]
    rows = [(i, t, "en" if i % 2 else None, "web" if i % 3 else "books", len(t or "")) for i, t in enumerate(texts)]
    rows.append((900, "zz qq " * 30, "xx", None, 180))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, 0) for i in range(40)] + [(900, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 40))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_report_follows_the_pipeline(spark, tables):
    rows = corpus_pipeline.corpus_quality_report(spark, tables).collect()
    kept = corpus_pipeline.run(spark, tables).count()
    stages = ["input"] + [name for name, _ in corpus_pipeline.STAGES[:-1]]
    groups = {(r.source, r.lang) for r in rows}
    assert len(rows) == len(groups) * len(stages) and (None, "xx") in groups and ("web", None) in groups
    documents = spark.read.parquet(f"{tables}/documents.parquet").collect()
    for source, lang in groups:
        own = sorted((r for r in rows if (r.source, r.lang) == (source, lang)), key=lambda r: r.stage_no)
        texts = [d.text or "" for d in documents if (d.source, d.lang) == (source, lang)]
        assert [r.stage for r in own] == stages
        assert {(r.input_documents, r.input_bytes) for r in own} == {(len(texts), sum(map(len, texts)))} == {(own[0].documents, own[0].bytes)}
        assert all(a.documents >= b.documents for a, b in zip(own, own[1:], strict=False))
    assert sum(r.documents for r in rows if r.stage_no == len(stages) - 1) == kept
    assert 0 < kept < len(documents)
