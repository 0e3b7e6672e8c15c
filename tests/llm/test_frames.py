"""Tests that shared DataFrame helpers match window functions and a reference graph search, and handle key skew."""

import random
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, repeat, row_number, spark_partition_id

from sensorlake.llm import frames
from sensorlake.llm.components import find_component_roots
from sensorlake.session import BROADCAST_ROWS_KEY, changed_settings
from tests.builders import sorted_values
from tests.llm.corpora import find_connected_components


def skewed_df(spark):
    return spark.range(3000).selectExpr(
        "IF(id % 10 < 8, 0, id % 7) AS key", "id", "id * 7919 % 1009 AS value"
    )


def test_deduplicate_drops_null_ids_and_keeps_smallest_row_per_id(make):
    df = make.frame(
        "id long, row string, `a.b` int",
        [(1, "b", 0), (1, "a", 1), (None, "c", 2), *[(2, None, 3)] * 2],
    )
    assert sorted_values(frames.deduplicate_by_id(df, "id")) == [
        (1, "a", 1),
        (2, None, 3),
    ]


def test_id_filters_are_exact_at_block_and_int64_boundaries(make, any_limits):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**32, 2**63 - 1]
    df = make.frame(
        "id long, block long, ids long, rows long", [(n, n, n, n) for n in ids]
    )
    ids_df = make.frame(
        "id long, turn int", [*((n, 1) for n in ids[::2]), (63, 2), (63, 2), (5, 1)]
    )
    assert sorted_values(frames.filter_by_ids(df, "id", ids_df)) == [
        (n, n, n, n) for n in sorted([*ids[::2], 63])
    ]
    assert sorted_values(frames.exclude_ids(df, "id", ids_df)) == [
        (n, n, n, n) for n in ids[1::2]
    ]


def test_excluding_dense_ids_above_broadcast_limit_avoids_shuffle(spark, capsys):
    with changed_settings(
        spark, {BROADCAST_ROWS_KEY: "50", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        filtered_df = frames.exclude_ids(
            skewed_df(spark), "id", spark.range(0, 3000, 2)
        )
        filtered_df.explain()
        assert (
            filtered_df.count() == 1500
            and "hashpartitioning" not in capsys.readouterr().out
        )


def test_arrow_batch_size_is_reduced_unless_already_configured(spark):
    @arrow_udf("long")
    def get_batch_size(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts))

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    frames.prefer_small_batches(session)
    large_texts_df = session.range(10, 40, 1, 1).select(
        repeat(col("id").cast("string"), 2**19).alias("text")
    )
    assert (
        large_texts_df.select(get_batch_size("text").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
        <= 5
    )
    session.conf.set(config_key, "9m")
    frames.prefer_small_batches(session)
    assert session.conf.get(config_key) == "9m"


def test_row_number_and_running_min_match_window_across_partitions(spark):
    df = skewed_df(spark)
    window = Window.partitionBy("key").orderBy("id")
    actual = frames.with_running_min(
        frames.with_row_number(df, "n", ["key"], ["id"]),
        "low",
        col("value"),
        ["key"],
        ["id"],
    )
    expected = df.withColumns(
        {"n": row_number().over(window) - 1, "low": F.min("value").over(window)}
    )
    assert sorted_values(actual) == sorted_values(expected)


def test_group_totals_match_window_and_split_hot_key_across_partitions(spark, crowded):
    actual = frames.with_group_totals(
        skewed_df(spark), ["key"], {"total": F.sum("value")}, "id"
    )
    assert sorted_values(actual) == sorted_values(
        skewed_df(spark).withColumn(
            "total", F.sum("value").over(Window.partitionBy("key"))
        )
    )
    assert (
        actual.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2400
    )


def test_finds_chain_and_star_components_across_batches_and_removes_scratch_tables(
    spark, make
):
    chain = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 140)),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    random.Random(2).shuffle(edges)
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        with frames.scratch_tables(spark, "trial") as materialize:
            roots = find_component_roots(
                make.frame("a long, b long", edges), materialize
            )
            actual = dict(sorted_values(roots))
            files = roots.inputFiles()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if root < node}
    assert files and not any(Path(urlsplit(file).path).exists() for file in files)
