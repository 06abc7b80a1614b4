"""Test the pipeline end to end on a synthetic corpus, and validate reports against the sample dataset."""

import hashlib

import duckdb
import pytest

import corpus_pipeline
from fleetpulse.llm import queries
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_text, table

QUESTION = generate_text(500, 30)


def write_folder(spark, data_dir, rows) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [(1, QUESTION)], item_id="int64", text="string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(40)]
    clean_rows += [
        (None, generate_text(41, 80)),
        (0, generate_text(42, 80)),
        (43, generate_text(43, 60_000)),
    ]
    low_quality_rows = [
        (50, None),
        (51, ""),
        (52, "spam " * 50),
        (53, generate_text(53, 80).replace(" ", "$$$ ")),
    ]
    duplicate_rows = [
        clean_rows[5],
        (60, clean_rows[6][1]),
        (61, clean_rows[-1][1] + " more"),
    ]
    contaminated_rows = [
        (70, f"{generate_text(70, 40)} {QUESTION} {generate_text(71, 40)}")
    ]
    # The password is a dummy value.
    secret_rows = [(80, f"{generate_text(80, 80)} password=madeup123")]
    result_df = corpus_pipeline.run(
        spark,
        write_folder(
            spark,
            tmp_path,
            clean_rows
            + low_quality_rows
            + duplicate_rows
            + contaminated_rows
            + secret_rows,
        ),
    )
    expected_rows = [*clean_rows, (80, f"{generate_text(80, 80)} [REDACTED]")]
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected_rows
    ]
    assert_same_rows(result_df.select("doc_id", "decoded_sha256"), digests)


def test_stages_handle_empty_input_and_filters_preserve_schema(spark, tmp_path):
    data_dir = write_folder(spark, tmp_path, [])
    docs_df = documents(spark, [])
    *filtered_dfs, encoded_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs_df.dtypes and df.isEmpty() for df in filtered_dfs)
    assert encoded_df.isEmpty()


@pytest.fixture(scope="module")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


def test_warc_round_trip_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/pages.parquet").create_view("pages")
        assert_same_rows(
            queries.warc_round_trip(spark, sample),
            connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall(),
        )


def test_toxicity_classifier_separates_held_out_toxic_and_clean_documents(
    spark, sample
):
    labelled_df = queries.toxicity_scores(spark, sample).join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    positive_rates = dict(
        labelled_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02


def test_quality_results_agree_with_labels(spark, sample):
    labelled_df = queries.quality_results(spark, sample).join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    evaluated_df = labelled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(evaluated_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.1
