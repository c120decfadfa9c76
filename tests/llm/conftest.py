import os

import pyarrow.parquet as pq
import pytest

from roofatlas.operators.lookup import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from tests.helpers import settings


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_folder):
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def no_broadcasts(spark):
    """Force shuffle joins with salted keys, and use very small Arrow batches."""
    arrow_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    with settings(
        spark,
        {BROADCAST_BYTES_SETTING: "0", ROWS_PER_TASK_SETTING: "20", **arrow_batch_conf},
    ):
        yield
