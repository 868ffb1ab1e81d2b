"""Tests for skewed joins, where one hot key holds a third of the rows and automatic broadcast is disabled."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.operators.joins import fingerprints, join_salted, narrow_to
from quaywatch.operators.quality import flag_unknown_ports
from tests.comparison import assert_tables_equal

NUM_ROWS = 90_000


@pytest.fixture
def rows(spark) -> DataFrame:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(NUM_ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -2, nullif(id div 10, 7)) AS key", "id"
    )


def get_max_partition_rows(df: DataFrame) -> int:
    return max(
        partition["count"]
        for partition in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_avoids_skew(rows, how):
    totals = (
        rows.where("key % 2 = 0")
        .groupBy("key")
        .agg(F.sum("id").alias("total"))
        .where("total > 100")
    )
    plain_df = rows.join(totals, "key", how)
    salted_df = join_salted(rows, totals, "key", "id", how)
    assert_tables_equal(salted_df, plain_df)
    post_join_filter = "total IS NULL OR total >= id"
    assert (
        get_max_partition_rows(salted_df.where(post_join_filter))
        < NUM_ROWS / 10
        < NUM_ROWS / 3
        <= get_max_partition_rows(plain_df.where(post_join_filter))
    )


def test_key_filter_keeps_all_matching_rows_and_avoids_skew(rows):
    filtered_df = narrow_to(rows, fingerprints(rows.where("id < 20"), ["key"]), ["key"])
    assert_tables_equal(filtered_df, rows.where("key IN (-2, 0, 1)"))
    partition_ids = (
        filtered_df.withColumn("task", F.spark_partition_id()).toPandas().task
    )
    assert partition_ids.value_counts().max() < NUM_ROWS / 10


def test_port_lookup_spreads_hot_key_across_partitions(rows):
    rows.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    events = rows.selectExpr("string(key) AS port_code", "string(id) AS event_id")
    flagged_df = flag_unknown_ports(
        events, events.select("port_code").distinct().where("port_code != '5'")
    )
    flagged_pdf = flagged_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert flagged_pdf.failed_test.count() == 14
    assert flagged_pdf.task.value_counts().max() < NUM_ROWS / 10


def test_million_key_filter_is_broadcastable_with_low_false_positive_rate(spark):
    num_keys = 1_000_000
    key_filter = fingerprints(spark.range(num_keys), ["id"])
    arrow_table = key_filter.toArrow()
    assert arrow_table.num_rows < 50_000 and arrow_table.nbytes < 8_000_000
    filtered_df = narrow_to(spark.range(2 * num_keys), key_filter, ["id"])
    true_positives, false_positives = filtered_df.selectExpr(
        f"count_if(id < {num_keys})", f"count_if(id >= {num_keys})"
    ).first()
    assert true_positives == num_keys and false_positives < num_keys / 100
