"""Per-poll outcomes and metrics for an ingestion run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    when,
)

from sensorlake.operators.selection import filter_rejected

_POLL_COLUMNS = ("poll_id", "run_at", "channel_id")
_ENTRY_COUNT_COLUMNS = ("fetched", "rejected", "inserted", "duplicates")
OUTCOME_COLUMNS = (*_POLL_COLUMNS, "outcome", "success", *_ENTRY_COUNT_COLUMNS)


def count_per_poll(df: DataFrame, output_col: str) -> DataFrame:
    """Count rows per `poll_id` into the column `output_col`."""
    return df.groupBy("poll_id").agg(count("*").alias(output_col))


def build_poll_outcomes(
    parsed_polls: DataFrame, entries: DataFrame, insert_counts: DataFrame
) -> DataFrame:
    """Build each parsed poll's outcome, with API call counts, any error and counts of its validated `entries`.

    `insert_counts` holds the number of readings `inserted` per poll. The feed is only requested if metadata is valid.
    """

    def format_request_error(endpoint: str) -> Column:
        message = concat_ws(
            " ",
            lit(f"{endpoint} call failed:"),
            f"{endpoint}_error",
            f"{endpoint}_status",
        )
        return when(col(f"{endpoint}_error").isNotNull(), message)

    has_valid_info = col("reject_reason").isNull()
    fetched_count = when(has_valid_info, array_size("entries")).cast("long")
    request_error = coalesce(
        format_request_error("info"), when(has_valid_info, format_request_error("feed"))
    )
    outcome = (
        when(~has_valid_info, "info_failed")
        .when(col("feed_error").isNotNull(), "feed_failed")
        .when(fetched_count > 0, "loaded")
        .otherwise("empty")
    )
    return (
        parsed_polls.select(
            *_POLL_COLUMNS,
            outcome.alias("outcome"),
            outcome.isin("loaded", "empty").alias("success"),
            fetched_count.alias("fetched"),
            when(has_valid_info, 2).otherwise(1).alias("api_calls"),
            request_error.isNotNull().cast("int").alias("api_errors"),
            coalesce(
                request_error, concat(lit("metadata rejected: "), "reject_reason")
            ).alias("error_text"),
        )
        .join(count_per_poll(filter_rejected(entries), "rejected"), "poll_id", "left")
        .join(
            insert_counts.groupBy("poll_id").agg(F.sum("inserted").alias("inserted")),
            "poll_id",
            "left",
        )
        .fillna(0, ["fetched", "rejected", "inserted"])
        .withColumn("duplicates", col("fetched") - col("rejected") - col("inserted"))
    )


def build_unfetched_outcomes(
    polls: DataFrame, outcome: str, api_calls: int = 0, error: Column | None = None
) -> DataFrame:
    """Build outcomes for polls that end before their metadata is fetched. They are successful unless `error` is given."""
    return polls.select(
        *_POLL_COLUMNS,
        lit(outcome).alias("outcome"),
        lit(error is None).alias("success"),
        *(lit(0).alias(name) for name in _ENTRY_COUNT_COLUMNS),
        lit(api_calls).alias("api_calls"),
        lit(int(error is not None)).alias("api_errors"),
        lit(error).alias("error_text"),
    ).distinct()
