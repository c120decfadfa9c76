import duckdb
import pytest

from roofatlas import cli
from roofatlas.llm import queries, sql
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_documents_df

QUERY_SQL_PAIRS = [
    (queries.url_verdicts, sql.URL_VERDICTS_SQL),
    (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL),
    (queries.repeated_passages, sql.REPEATED_PASSAGES_SQL),
]


@pytest.mark.parametrize(
    "query, statement",
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, sample_folder, query, statement):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{sample_folder}/{table_name}.parquet").create_view(
                table_name
            )
        assert_same_rows(query(spark, sample_folder), conn.sql(statement).fetchall())


def test_job_runs_from_cli(spark, tmp_path):
    make_documents_df(spark, [(1, "Hello world"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = [
        "token_counts",
        str(tmp_path),
        "--cache",
        f"{tmp_path}/cache",
        "--result",
        f"{tmp_path}/rows",
    ]
    cli.run(spark, cli.build_parser(queries.JOBS).parse_args(argv))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rows"), [(1, 11, 2, False), (2, 0, 0, False)]
    )
    assert any((tmp_path / "cache").glob("tokenizer=*/*.parquet"))
