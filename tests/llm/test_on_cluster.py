"""Test the corpus jobs on a mocked cluster whose checkpoint directory has no URI scheme."""

import pytest

import corpus_pipeline
from roofatlas.llm.queries import JOBS
from tests.helpers import as_cluster, collect_rows
from tests.llm.corpora import make_documents_df, generate_text

N_ROWS = 12
NAMES = [
    "pipeline",
    "toxicity_scores",
    "near_duplicates",
    "packed_pieces",
    "token_file_contents",
    "token_counts",
    "benchmark_overlap",
    "url_verdicts",
    "repeated_passages",
    "language_model_scores",
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    ids_df = spark.range(N_ROWS)
    # All texts, labels and URLs are synthetic.
    tables = {
        "documents": make_documents_df(
            spark, [(n, generate_text(n, 100)) for n in range(N_ROWS)]
        ),
        "labels": ids_df.selectExpr("id AS doc_id", "int(id % 2) AS toxic"),
        "benchmark": spark.createDataFrame(
            [(0, generate_text("question", 25))], "item_id long, text string"
        ),
        "pages": ids_df.selectExpr(
            "id AS page_id", "concat('https://example.com/en/', id) AS url"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_returns_all_ids_on_cluster(spark, source, tmp_path, name):
    job = {**JOBS, "pipeline": corpus_pipeline.run}[name]
    with as_cluster(spark, tmp_path):
        assert {row[0] for row in collect_rows(job(spark, source))} == set(
            range(N_ROWS)
        )
    assert any(tmp_path.glob("roofatlas-*/*"))
