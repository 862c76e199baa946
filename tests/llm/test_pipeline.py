import hashlib

import pytest

import corpus_pipeline
from carefold.llm import queries
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_prose

NATIVE_QUERIES = [
    queries.personal_data,
    queries.quality_verdicts,
    queries.license_labels,
]
OTHER_QUERIES = [
    *(queries.repeated_passages, queries.training_mixture, queries.token_round_trip),
    *(queries.simhash_duplicates, queries.predicted_languages, corpus_pipeline.run),
]


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, folder_of, tmp_path, stop_at
):
    # The email address is synthetic.
    rows = [
        *EDGE_CASE_ROWS,
        *[(1, generate_prose(1, 900))] * 2,
        (2, f"{generate_prose(1, 900)} again"),
        (3, f"{generate_prose(3, 700)} write to someone@example.org"),
        (4, generate_prose(4, 60).upper()),
        (None, generate_prose(5, 30), None, None),
    ]
    input_dir = folder_of(rows)
    with stop_at("pii"):
        corpus_pipeline.run(spark, input_dir, tmp_path)
    tokens_df = corpus_pipeline.run(spark, input_dir, tmp_path)

    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    filtered_df, deduplicated_df, masked_df, mixture_df = stage_dfs
    assert all(
        df.columns == queries.read_table(spark, input_dir).columns for df in stage_dfs
    )
    assert collect_multiset(filtered_df, "doc_id") == {
        (1,): 2,
        (2,): 1,
        (3,): 1,
        (None,): 1,
    }
    assert collect_multiset(deduplicated_df, "doc_id") == {(1,): 1, (3,): 1, (None,): 1}
    assert masked_df.filter("doc_id = 3").first().text.endswith("write to [EMAIL]")
    assert collect_multiset(mixture_df, "doc_id") == {(1,): 1, (3,): 1, (None,): 2}
    assert collect_multiset(tokens_df, "doc_id", "decoded_sha256") == {
        (doc_id, hashlib.sha256(text.encode()).hexdigest()): count
        for (doc_id, text), count in collect_multiset(
            mixture_df, "doc_id", "text"
        ).items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_supports_column_pruning_and_keeps_n_chars_accurate(
    spark, sample, name, stage
):
    docs_df = queries.read_table(spark, sample)
    result_df = stage(spark, docs_df, sample)
    assert result_df.dtypes == docs_df.dtypes
    assert (
        collect_multiset(result_df, "lang", "n_chars = length(text)").keys()
        == collect_multiset(docs_df, "lang", "true").keys()
    )


@pytest.mark.parametrize(
    "query", NATIVE_QUERIES + OTHER_QUERIES, ids=lambda query: query.__name__
)
def test_empty_input_returns_empty_result(spark, folder_of, query):
    assert query(spark, folder_of([])).collect() == []


def test_native_operators_use_no_python_udfs_or_shuffles(spark, sample, capsys):
    docs_df = queries.read_table(spark, sample)
    stages = (corpus_pipeline.filter_quality, corpus_pipeline.mask_personal_data)
    for result_df in [
        *(stage(spark, docs_df, sample) for stage in stages),
        *(query(spark, sample) for query in NATIVE_QUERIES),
    ]:
        result_df.explain()
        plan = capsys.readouterr().out
        assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
