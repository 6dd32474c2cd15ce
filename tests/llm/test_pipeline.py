from collections import Counter

import pytest

import corpus_pipeline
from staycast.llm import queries
from staycast.llm.__main__ import main
from staycast.sources.scratch import materialize
from tests.llm.corpus import assert_passed_through


def read_stage_outputs(spark, docs_df, folder):
    """Materialize and collect each stage's output. All stages but the last must preserve the input schema."""
    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        results[name] = docs_df.collect()
    return results


@pytest.fixture(scope="module")
def stages(spark, medium):
    return read_stage_outputs(
        spark, queries.read_documents(spark, medium.folder), medium.folder
    )


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_drops_toxic_documents_and_keeps_clean_ones(spark, medium, stages):
    labels = spark.read.parquet(medium.path("labels")).collect()
    retained_ids = ids(stages["toxicity"])
    assert sum(
        (row.doc_id in retained_ids) == (row.toxic == 1) for row in labels
    ) <= 0.02 * len(labels)


def test_removes_duplicate_lines(stages):
    line_counts = Counter(
        line for row in stages["line_dedup"] for line in row.text.split("\n")
    )
    input_lines = {line for row in stages["toxicity"] for line in row.text.split("\n")}
    assert set(line_counts.values()) == {1}
    assert set(line_counts) <= input_lines and len(line_counts) > 0.9 * len(input_lines)


def test_each_stage_outputs_subset_of_upstream_documents(stages):
    assert (
        ids(stages["simhash_dedup"])
        <= ids(stages["line_dedup"])
        <= ids(stages["toxicity"])
    )
    assert set(ids(stages["mixing"])) <= set(ids(stages["simhash_dedup"]))
    assert ids(stages["bpe"]) == ids(stages["mixing"])
    assert all(
        row.is_lossless and len(row.ids) == 4 * row.n_tokens for row in stages["bpe"]
    )


def test_all_stages_handle_edge_case_rows(spark, small, odd_docs):
    results = read_stage_outputs(spark, odd_docs, small.folder)
    assert len(results["toxicity"]) == odd_docs.count()
    assert (
        len(results["simhash_dedup"])
        < len(results["line_dedup"])
        < len(results["toxicity"])
    )
    assert_passed_through(results["mixing"])
    assert results["bpe"] and all(row.is_lossless for row in results["bpe"])


def test_empty_input_returns_no_rows(spark, small, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(small.path("labels")).limit(0).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_writes_query_result(spark, small, tmp_path):
    main(["paragraph_fingerprints", small.folder, str(tmp_path)])
    n_texts = (
        queries.read_documents(spark, small.folder).select("text").distinct().count()
    )
    assert (
        spark.read.parquet(str(tmp_path)).select("fingerprint").distinct().count()
        == n_texts
    )
