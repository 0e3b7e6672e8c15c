"""Tests that streaming output is unaffected by arrival order, restarts and batch replays."""

import random
from functools import partial

import pytest
from pyspark.sql.functions import input_file_name
from sensorlake.operators import rollups
from sensorlake.session import changed_settings
from sensorlake.sources import landing
from sensorlake.streaming import alerts, band_join
from sensorlake.streaming.ingest import ingest_polls
from tests.builders import (
    NOW,
    ago,
    make_entry,
    sorted_values,
    make_poll,
    make_reading,
    make_reading_series,
    values,
)


@pytest.fixture
def stream(spark, store, tmp_path, outage):
    """Return a helper that runs a streaming job once per input DataFrame.

    If `table` is given, the last batch fails after writing to that table and is then replayed.
    """

    def run_stream(job, batch_dfs, table=None):
        input_dir = str(tmp_path / "arriving")

        def start_query():
            with changed_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
                return job(
                    spark.readStream.schema(batch_dfs[0].schema).parquet(input_dir),
                    store,
                )

        for batch_df in batch_dfs:
            batch_df.coalesce(1).write.mode("append").parquet(input_dir)
            if table and batch_df is batch_dfs[-1]:
                with outage(table, after_write=True):
                    start_query().awaitTermination()
            query = start_query()
            query.awaitTermination()
        return table.read() if table else query

    return run_stream


@pytest.fixture(scope="module")
def shuffled(make):
    rng = random.Random(12)
    return make.readings(
        *(
            make_reading(
                ago(minutes=age),
                rng.choice([None, -1, 2, 7]),
                age % 3,
                imported_at=rng.choice([NOW, None]),
            )
            for age in [-(10**6), 10**7, *(rng.randrange(20_000) for _ in range(148))]
        )
    )


def split_into_batches(readings):
    return [
        readings.filter(f"entry_id BETWEEN {first_id} AND {first_id + 49}")
        for first_id in (1, 51, 101)
    ]


def get_max_rows_per_task(df):
    """Return the most rows written by any task. Assumes a single-partition table, where each task writes one file."""
    return max(values(df.groupBy(input_file_name()).count(), "count"))


def test_alerts_use_stored_baseline_and_are_emitted_once(
    store, stream, make, any_limits
):
    history = make.readings(
        *make_reading_series([9, 10, 11]),
        *make_reading_series([5, 5], 2),
        *make_reading_series([5], 3),
        make_reading(NOW, 10**6),
    )
    alerts.store_baselines(history, store, until=NOW)
    unscored_rows = [
        make_reading(ago(seconds=1), 99),
        make_reading(NOW, 99, 2),
        make_reading(NOW, 99, 3),
    ]
    batch_dfs = [
        make.readings(make_reading(NOW, 13), make_reading(NOW, 14), *unscored_rows),
        make.readings(make_reading(NOW, 5)),
    ]
    result = stream(alerts.raise_alerts, batch_dfs, alerts.get_alerts_table(store))
    assert sorted_values(result, "field_value", "z_score") == [(5, 5), (14, 4)]


def test_band_join_buffers_both_sides_and_evicts_expired_state(
    store, stream, make, any_limits
):
    def make_stream_reading(entry_id, channel_id, created_minute, imported_minute):
        imported_at = None if imported_minute is None else ago(minutes=-imported_minute)
        return make_reading(
            ago(minutes=-created_minute),
            entry_id,
            channel_id,
            entry_id=entry_id,
            imported_at=imported_at,
        )

    batches = [
        [
            (1, 1, 0, 0),
            (2, 2, 60, 60),
            (3, 1, 125, 125),
            (4, 2, 125, 125),
            (5, 2, 9999, 125),
        ],
        [
            (6, 2, 5, 125),
            (7, 2, 4, 125),
            (8, 2, 0, None),
            (9, 1, 65, 130),
            (10, 1, 66, 130),
        ],
        [(11, 1, 2000, 2000), (12, 2, 2010, 2010)],
    ]
    batch_dfs = [
        make.readings(*(make_stream_reading(*row) for row in batch))
        for batch in batches
    ]
    store.readings.append(make.readings(*make_reading_series(range(20), 2)))
    query = stream(
        partial(band_join.join_pairs, pairs=make.pairs((1, 2), (1, 2))), batch_dfs
    )
    result = sorted_values(
        band_join.read_matches(store), "pair_id", "weather_entry_id", "traffic_entry_id"
    )
    assert result == [
        (pair_id, *match) for pair_id in (1, 2) for match in [(1, 6), (3, 4), (9, 2)]
    ]
    # State retains only the last weather reading (two bins for each of two pairs) and one copy of the last traffic reading.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 5


def test_each_polled_reading_is_loaded_exactly_once(
    spark, store, make, tmp_path, outage
):
    landing_dir = str(tmp_path / "landing")
    first_polled_at = ago(minutes=20)
    second_polled_at = ago(minutes=5)

    def start_query():
        lines = landing.stream_landed(spark, landing_dir)
        return ingest_polls(
            lines, store, lambda: make.roster(1), every=None, clock=lambda: NOW
        )

    first_poll = make_poll(
        make_entry(1, field1="1"), make_entry(2, "never"), polled_at=first_polled_at
    )
    landing.land_polls(
        make.polls(first_poll, make_poll(make_entry(1), channel_id=2)), landing_dir
    )
    start_query().awaitTermination()
    second_poll = make_poll(
        make_entry(1, field1="2"),
        make_entry(3, "2001-01-01T00:00:00Z", field1="3"),
        poll_id=3,
        polled_at=second_polled_at,
    )
    landing.land_polls(make.polls(first_poll, second_poll), landing_dir)
    with outage(store.readings, after_write=True):
        start_query().awaitTermination()
    start_query().awaitTermination()
    assert sorted_values(
        store.readings.read(), "entry_id", "field1", "imported_at"
    ) == [(1, 1, first_polled_at), (3, 3, second_polled_at)]
    assert sorted_values(store.run_log.read(), "log_id", "inserted") == [(1, 1), (3, 1)]
    assert (
        store.quarantine.read().count(),
        values(store.rollups.read(), "reading_count"),
    ) == (1, [1, 1])
