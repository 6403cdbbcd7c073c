"""A large batch of readings is written by multiple tasks, regardless of its input file count."""

import pyarrow.parquet as pq

from tests.support import collect_rows, settings
from wattloom.operators.ordering import TASK_ROWS_SETTING
from wattloom.streaming.forward_fill import forward_fill


def test_single_partition_batch_is_written_in_bounded_tasks(spark, tmp_path):
    batch_df = spark.range(4001, numPartitions=1).selectExpr(
        "id % 4 as building_id",
        "0 as meter",
        "timestamp_ntz '2016-01-01' + interval 1 second * id as ts",
        "double(nullif(id, 4000)) as meter_reading",
    )
    job = forward_fill(batch_df, str(tmp_path))
    with settings(spark, {TASK_ROWS_SETTING: 500}):
        job.store_batch(batch_df, 0)
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("known/**/*.parquet")
    ]
    assert sum(row_counts) == 4000 and max(row_counts) < 1000
    assert collect_rows(job.result(), "filled_reading") == [(3996.0,)]
