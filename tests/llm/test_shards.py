"""Tests that single-stage and multi-stage shuffles deliver every record to its shard."""

import pyarrow as pa
import pytest

from tallyfit.llm.shards import PAYLOAD_SCHEMA, ShardShuffler, unpack
from tests.support import assert_rows, physical_plan


@pytest.mark.parametrize(("fan_out", "shuffles"), [(100, 1), (4, 3)])
def test_each_shard_is_delivered_once_with_all_records(
    spark, as_if_large, fan_out, shuffles
):
    shuffler = ShardShuffler(37, fan_out)

    def collect_ids_by_shard(payloads):
        for shard in unpack(payloads):
            records = pa.concat_batches(list(shard))
            yield pa.record_batch(
                {
                    "shard": records["shard"].unique(),
                    "ids": [sorted(records["id"].to_pylist())],
                }
            )

    records_df = spark.range(0, 1000, numPartitions=5).selectExpr(
        "id % 37 AS shard", "id"
    )
    payloads_df = records_df.mapInArrow(shuffler.pack, PAYLOAD_SCHEMA)
    result_df = shuffler.deliver(payloads_df).mapInArrow(
        collect_ids_by_shard, "shard bigint, ids array<bigint>"
    )
    assert physical_plan(result_df).count("Exchange") == shuffles
    assert_rows(
        result_df, [(shard, list(range(shard, 1000, 37))) for shard in range(37)]
    )
