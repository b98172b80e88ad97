from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from firmatlas.llm.runtime import Steps, stored
from firmatlas.session import run_concurrently
from tests.support import collect_multiset, count_shuffled_rows


def test_concurrent_steps_preserve_spark_config(spark, setting):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    setting(config_key, "77m")
    run_concurrently(
        spark,
        (partial(stored, spark.range(0, 10**exponent, 1, 1)) for exponent in range(7)),
    )
    assert spark.conf.get(config_key) == "77m"


@pytest.mark.parametrize(("most_buckets", "buckets"), [(100, 12), (4, 4)])
def test_bucketed_rows_are_evenly_distributed_and_not_shuffled_by_join(
    spark, setting, most_buckets, buckets
):
    setting("spark.sql.sources.bucketing.maxBuckets", str(most_buckets))
    with Steps(spark) as steps:
        bucketed = steps.settle(spark.range(0, 1200, numPartitions=12))
        counts_df = steps.store(bucketed.rows.groupBy("home").count())
        joined_df = bucketed.rows.join(
            bucketed.route(counts_df).hint("shuffle_hash"), "home"
        )
        assert (
            count_shuffled_rows(spark, joined_df.collect) == bucketed.buckets == buckets
        )
        assert collect_multiset(joined_df.select(spark_partition_id())) == {
            (i,): 1200 // buckets for i in range(buckets)
        }
