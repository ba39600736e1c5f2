import os

import corpus_pipeline
from feedpulse.llm import queries


def test_stages_pass_documents_on(spark, tmp_path):
    base, docs = os.path.join(os.environ["TEST_DATA_DIR"], "odd"), None
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, base).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert docs.count() > 0, name
        if k < 3:
            assert docs.columns == columns and docs.count() < before
            before = docs.count()
    assert docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages"):
        spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/odd/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    jobs = [
        queries.repeated_passages, queries.benchmark_leaks, queries.near_duplicates, queries.tokens_in_files, queries.document_quality,
        queries.licence_notices, queries.quality_ledger, queries.personal_data_spans, queries.source_mix, queries.page_verdicts,
    ]
    failed = []
    for job in jobs:
        try:
            assert job(spark, str(tmp_path)).count() == 0
        except Exception as error:
            failed.append((job.__name__, str(error)[-600:]))
    assert not failed
