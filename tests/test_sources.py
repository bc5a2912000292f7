"""Sources and sinks: declared schemas, typed sinks and publishing round trips."""

from __future__ import annotations

import os
import posixpath

import pytest
from pyspark.sql import types as T

from cadenza.plans import catalogue
from cadenza.session import new_run_dir
from cadenza.sources import schemas
from cadenza.sources.tables import MissingColumnError, publish_tables, read_table, write_scores


def test_missing_required_column_fails(spark):
    run = new_run_dir(spark, "test-sources")
    path = posixpath.join(run, "tracks")
    spark.createDataFrame([(1, [1])], "track_id bigint, genres array<bigint>").write.parquet(path)
    with pytest.raises(MissingColumnError):
        read_table(spark, path, schemas.TRACKS)


def test_declared_types_are_applied(spark):
    run = new_run_dir(spark, "test-sources")
    path = posixpath.join(run, "plays")
    spark.createDataFrame([(1, 2, 3, None, 0)],
                          "user_id int, track_id int, track_seq bigint, started_at timestamp_ntz, "
                          "__index_level_0__ bigint").write.parquet(path)
    df = read_table(spark, path, schemas.INTERACTIONS)
    assert df.schema == schemas.INTERACTIONS


def test_score_sink_has_the_fixed_schema(spark):
    run = new_run_dir(spark, "test-sources")
    path = posixpath.join(run, "scores")
    df = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.25)], "user_id int, item_id int, score double")
    write_scores(df, path)
    back = spark.read.parquet(path)
    assert [(f.name, f.dataType) for f in back.schema.fields] == [
        ("user_id", T.LongType()), ("item_id", T.LongType()), ("score", T.FloatType())]
    assert sorted(back.collect()) == sorted(spark.createDataFrame(
        [(1, 2, 0.5), (1, 3, 0.25)], schemas.SCORES).collect())


def test_clean_catalog_publishes_round_trip(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    target = "file://" + new_run_dir(spark, "test-publish")
    tracks = catalogue.clean_catalog(spark, folder, publish_uri=target)
    items = spark.read.parquet(posixpath.join(target, "items"))
    events = spark.read.parquet(posixpath.join(target, "events"))
    assert sorted(items.collect()) == sorted(tracks.collect())
    assert sorted(events.collect()) == sorted(catalogue.clean_play_log(spark, folder).collect())


def test_publish_tables_writes_each_table(spark):
    target = new_run_dir(spark, "test-publish")
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    written = publish_tables({"one": df, "two": df}, target)
    assert set(written) == {"one", "two"}
    assert spark.read.parquet(written["two"]).collect() == df.collect()


def test_names_blank_after_stripping_white_space_do_not_count(spark):
    # Made-up names dictionary for the test: blanks of several kinds, a repeat, a null.
    run = new_run_dir(spark, "test-names")
    rows = [(1, "track", "Song"), (2, "track", " \t "), (3, "track", ""), (4, "track", None),
            (5, "track", "\nB\n"), (5, "track", "\nB\n"), (6, "genre", "\t")]
    spark.createDataFrame(rows, "id bigint, type string, name string").write.parquet(
        posixpath.join(run, "catalog_names.parquet"))
    got = {r.type: (r.rows, r.ids, r.named) for r in catalogue.catalog_type_counts(spark, run).collect()}
    assert got == {"track": (6, 5, 2), "genre": (1, 1, 0)}
