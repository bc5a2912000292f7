"""Large tables are sorted and grouped in parts of bounded size, with the same results."""

import pytest
from pyspark.sql import functions as F

from cadenza.operators import cleaning, features, lists, parts, split
from tests.test_plans import plan


@pytest.fixture
def plays(spark):
    """Invented plays: 2,000 of 50 users and 40 tracks."""
    return spark.range(2000).select(
        (F.col("id") % 50).alias("user_id"), (F.col("id") * 7 % 40).alias("item_id"), F.col("id").cast("int").alias("track_seq"),
        F.timestamp_seconds(1_650_000_000 + F.col("id") * 3600).cast("timestamp_ntz").alias("started_at"))


def most_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("job", [
    cleaning.dedup_plays,
    lambda plays: split.active_history(plays, 30, 5),
])
def test_rows_of_a_part_do_not_grow_with_the_table(plays, monkeypatch, job):
    usual = job(plays)
    expected, few = usual.collect(), most_rows(usual)
    monkeypatch.setattr(parts, "ROWS_PER_PART", 50)
    fine = job(plays)
    assert sorted(fine.collect()) == sorted(expected)
    assert most_rows(fine) < few / 2


@pytest.mark.parametrize("job", [
    lambda plays: lists.mark_hits(plays.select("user_id", "item_id").distinct(), plays, "hits"),
    lambda plays: features.user_tag_counts(plays, plays.select("item_id", F.array(F.col("item_id") % 9).alias("genres")).distinct()),
])
def test_pairs_are_counted_in_small_parts(plays, monkeypatch, job):
    expected = job(plays).collect()
    monkeypatch.setattr(parts, "ROWS_PER_PART", 50)
    fine = job(plays)
    assert sorted(fine.collect()) == sorted(expected)
    assert ", 40), REPARTITION_BY_NUM" in plan(fine)


def test_small_tables_keep_the_usual_parts(spark, plays):
    assert parts.deal_out(plays, 2000, "user_id").rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
