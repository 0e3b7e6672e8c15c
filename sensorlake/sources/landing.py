"""The landing zone, where pollers write raw responses for the ingestion jobs, one JSON line per poll.

Response bodies are stored as strings, so error pages and truncated bodies can be landed like any other response.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, sha2, struct, to_json, when
from pyspark.sql.types import StructField, StructType

from sensorlake.functions.documents import classify_request_error, is_good
from sensorlake.functions.evaluation import evaluate_once
from sensorlake.functions.fields import any_of
from sensorlake.schemas import POLLS, STRING
from sensorlake.store.folder import Folder

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "columnNameOfCorruptRecord": "damaged_line",
}
_LANDING_SCHEMA = StructType([*POLLS, StructField("damaged_line", STRING)])
_REQUIRED_COLUMNS = ("poll_id", "run_at", "channel_id", "polled_at")


def land_polls(polls: DataFrame, landing_dir: str) -> None:
    """Atomically write polls to the landing directory as a single delivery subdirectory."""
    name = f"delivery-{uuid.uuid4().hex}"
    polls.to(POLLS).write.options(**_JSON_OPTIONS).json(f"{landing_dir}/_{name}")
    Folder(polls.sparkSession, landing_dir).rename(f"_{name}", name)


def list_deliveries(spark: SparkSession, landing_dir: str) -> list[str]:
    """List the delivery names in the landing directory. A standalone file also counts as a delivery."""
    return Folder(spark, landing_dir).names()


def read_landed(
    spark: SparkSession, landing_dir: str, delivery_names: Sequence[str] | None = None
) -> DataFrame:
    """Read the named deliveries (all by default), including corrupt records."""
    paths = (
        [landing_dir]
        if delivery_names is None
        else [f"{landing_dir}/{name}" for name in delivery_names]
    )
    if not paths:
        return spark.range(0).select().to(_LANDING_SCHEMA)
    return (
        spark.read.schema(_LANDING_SCHEMA)
        .options(**_JSON_OPTIONS)
        .json(paths, recursiveFileLookup=True)
    )


def stream_landed(
    spark: SparkSession, landing_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream new files from the landing directory, with the same schema as `read_landed`."""
    trigger_options = (
        {}
        if max_files_per_batch is None
        else {"maxFilesPerTrigger": max_files_per_batch}
    )
    return (
        spark.readStream.schema(_LANDING_SCHEMA)
        .options(**_JSON_OPTIONS, **trigger_options)
        .json(landing_dir, recursiveFileLookup=True)
    )


def filter_well_formed_polls(raw_polls: DataFrame) -> DataFrame:
    """Return the landed records that parsed successfully and have all required values."""
    return raw_polls.filter(~_is_corrupt()).drop("damaged_line")


def find_unreadable_feeds(raw_polls: DataFrame) -> DataFrame:
    """Return deduplicated records that are corrupt or lack a valid feed, with the `error` and the offending text."""
    feed_error = classify_request_error(
        "feed_status", is_good("feed_status", "feed_body")
    )
    error = evaluate_once(when(_is_corrupt(), "damaged_line").otherwise(feed_error))
    text = coalesce("damaged_line", "feed_body")
    return (
        raw_polls.select(
            "poll_id",
            "channel_id",
            "polled_at",
            error.alias("error"),
            text.alias("text"),
        )
        .filter(col("error").isNotNull())
        .withColumn(
            "fingerprint", sha2(to_json(struct("poll_id", "channel_id", "text")), 256)
        )
        .dropDuplicates(["fingerprint"])
    )


def _is_corrupt() -> Column:
    return any_of(
        [
            col("damaged_line").isNotNull(),
            *(col(name).isNull() for name in _REQUIRED_COLUMNS),
        ]
    )
