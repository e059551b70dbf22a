import pytest

import corpus_pipeline
from riskloom.storage.workspace import materialize_as_parquet
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted_tuples

CLEAN, ORIGINAL, COPY, NEAR_COPY, LEAK, SECRET, TOXIC = range(5000, 5007)


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    """Run the pipeline on the medium dataset plus injected test cases; return the input and each stage's output."""
    rows = read_table_rows(
        medium_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "toxic"))
    original, (benchmark_text,) = (
        random_text("original", 3000),
        read_table_rows(medium_dir, "benchmark", "text")[0],
    )
    injected_texts = {
        CLEAN: random_text("clean", 200),
        ORIGINAL: original,
        COPY: original,
        NEAR_COPY: f"{original} postscript",
        LEAK: f"{random_text('leak', 200)} {benchmark_text}",
        # Dummy password used only for testing.
        SECRET: f"{random_text('secret', 200)} password=not-a-real-one",
        TOXIC: " ".join(text for doc_id, text, *_ in rows[:300] if labels.get(doc_id)),
    }
    rows += [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    stage_dfs = {"input": create_documents_df(spark, [*rows, *edge_case_rows()])}
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs[name] = materialize_as_parquet(
            stage(spark, list(stage_dfs.values())[-1], medium_dir), name
        )
    return stage_dfs


def test_each_filter_drops_expected_cases_and_keeps_clean_documents(results):
    ids_by_stage = [
        {doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")}
        for df in list(results.values())[:-1]
    ]
    dropped_by_stage = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert [
        dropped_ids & set(range(CLEAN, TOXIC + 1)) for dropped_ids in dropped_by_stage
    ] == [{TOXIC}, {COPY, NEAR_COPY}, {LEAK}, set()]
    assert (
        len(ids_by_stage[-1]) > 0.75 * len(ids_by_stage[0]) and None in ids_by_stage[-1]
    )


def test_preserves_schema_and_redacts_secrets(results):
    assert all(
        df.dtypes == results["input"].dtypes for df in list(results.values())[:-1]
    )
    redacted = f"{random_text('secret', 200)} password=[SECRET]"
    assert collect_sorted_tuples(
        results["secrets"].filter(f"doc_id = {SECRET}"), "text", "n_chars"
    ) == [(redacted, len(redacted))]


def test_mixture_preserves_token_count_and_samples_only_input_texts(results):
    input_rows = collect_sorted_tuples(results["secrets"], "doc_id", "text")
    sampled_rows = results["mixing"].collect()
    assert {(row.doc_id, row.text) for row in sampled_rows} < set(input_rows)
    total_tokens = sum(len((text or "").encode().split()) for _, text in input_rows)
    assert sum(row.draw.tokens_taken for row in sampled_rows) == total_tokens


def test_empty_inputs_produce_empty_mixture(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
