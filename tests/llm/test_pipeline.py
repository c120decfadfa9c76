from pyspark.sql.functions import length

import corpus_pipeline
from roofatlas.llm.queries import TRAINING_TOKENIZER
from roofatlas.scratch import materialize
from tests.llm.corpora import make_documents_df, reference_token_ids, generate_text

PASSAGE = generate_text("passage", 60)
QUESTION = generate_text("question", 25)
ROWS = [
    (1, generate_text(1, 200)),
    (1, generate_text(1, 200)),
    (2, generate_text(1, 200) + " more"),
    (3, f"{generate_text(3, 100)} {PASSAGE}"),
    (4, f"{PASSAGE} {generate_text(4, 100)}"),
    (5, PASSAGE),
    (6, f"{generate_text(6, 100)} {QUESTION}"),
    (7, "echo " * 100),
    (8, None),
    (9, ""),
    (10, generate_text(10, 9000)),
    (None, generate_text(11, 100)),
]


def write_source(spark, source_dir, rows):
    docs_df = make_documents_df(spark, rows, clashing=True).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{source_dir}/documents.parquet")
    spark.createDataFrame([(0, QUESTION)], "item_id long, text string").write.parquet(
        f"{source_dir}/benchmark.parquet"
    )
    return str(source_dir)


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    source_dir = write_source(spark, tmp_path, ROWS)
    stage_dfs = [spark.read.parquet(f"{source_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], source_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    rows_by_stage = [df.orderBy("doc_id").collect() for df in stage_dfs[1:-1]]
    assert [[row.doc_id for row in rows] for rows in rows_by_stage] == [
        [None, 1, 1, 2, 3, 4, 5, 6, 10],
        [None, 1, 3, 4, 5, 6, 10],
        [None, 1, 3, 4, 6, 10],
        [None, 1, 3, 4, 10],
    ]
    texts = {row.doc_id: row.text for row in rows_by_stage[-1]}
    assert texts == {doc_id: dict(ROWS)[doc_id] for doc_id in texts} | {
        4: generate_text(4, 100)
    }
    assert all(row.n_chars == len(row.text) for row in rows_by_stage[-1])
    n_tokens = dict(stage_dfs[-1].groupBy("doc_id").sum("length").collect())
    assert n_tokens == {
        doc_id: len(reference_token_ids(TRAINING_TOKENIZER, text)) + 1
        for doc_id, text in texts.items()
    }


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_source(spark, tmp_path, [])).collect() == []
