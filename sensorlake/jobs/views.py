"""Spark catalog views over the store's tables. Each view is the SQL equivalent of a DataFrame operator."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from sensorlake.functions.times import ORIGIN, UNIX_EPOCH, to_naive_utc
from sensorlake.operators import fleet
from sensorlake.schemas import PANEL_SLOTS

_CURRENT_UTC_TIME = f"TIMESTAMP_NTZ '{UNIX_EPOCH}' + make_dt_interval(0, 0, 0, unix_seconds(current_timestamp()))"


def view_definitions(
    database: str, as_of: datetime | None, compared_channels: Sequence[int]
) -> dict[str, str]:
    """Return the SQL query for each view by name. Without `as_of`, ages are relative to query time."""
    if len(compared_channels) > len(PANEL_SLOTS):
        raise ValueError(f"at most {len(PANEL_SLOTS)} channels can be compared")
    now = (
        f"({_CURRENT_UTC_TIME})"
        if as_of is None
        else f"TIMESTAMP_NTZ '{to_naive_utc(as_of)}'"
    )

    def build_age_sql(time_column: str, unit: str) -> str:
        bucket_indices = (
            f"({timestamp} - TIMESTAMP_NTZ '{ORIGIN}') div INTERVAL 1 {unit}"
            for timestamp in (now, time_column)
        )
        return " - ".join(bucket_indices)

    slot_channel_ids = [*map(int, compared_channels), *["NULL"] * len(PANEL_SLOTS)][
        : len(PANEL_SLOTS)
    ]
    pivot_columns = ", ".join(
        f"max({column}) FILTER (WHERE channel_id = {channel_id}) AS channel{slot}_{suffix}"
        for slot, channel_id in enumerate(slot_channel_ids, 1)
        for suffix, column in (("name", "channel_name"), ("field1", "field1_avg"))
    )
    return {
        "latest_readings": f"""
            WITH last_times AS (
                SELECT channel_id, max(created_at) AS created_at FROM {database}.readings GROUP BY channel_id
            ), newest AS (
                SELECT * FROM {database}.readings SEMI JOIN last_times USING (channel_id, created_at)
            )
            SELECT channel_id, channel_name, description, entry_id, newest.created_at, field1, field2, field3, field4,
                newest.latitude, newest.longitude, {build_age_sql("newest.created_at", "MINUTE")} AS minutes_since_update
            FROM {database}.channels LEFT JOIN newest USING (channel_id)
            WHERE is_active
        """,
        "channel_summary": f"""
            WITH coverage AS (
                SELECT channel_id, count(*) AS readings, min(created_at) AS first_reading,
                    max(created_at) AS last_reading, count(DISTINCT date(created_at)) AS days
                FROM {database}.readings GROUP BY channel_id
            )
            SELECT channel_id, channel_name, description, is_active, zeroifnull(readings) AS total_readings,
                first_reading, last_reading,
                {build_age_sql("first_reading", "HOUR")} - ({build_age_sql("last_reading", "HOUR")}) AS data_span_hours,
                zeroifnull(days) AS days_with_data
            FROM {database}.channels LEFT JOIN coverage USING (channel_id)
        """,
        "channel_health": f"""
            WITH volume AS (
                SELECT channel_id, max(created_at) AS last_reading,
                    count_if(created_at >= {now} - INTERVAL 1 DAY) AS readings_last_24_hours
                FROM {database}.readings GROUP BY channel_id
            ), scores AS (
                SELECT channel_id, double(try_divide(sum(quality_score), count(quality_score))) AS quality_score
                FROM {database}.quality WHERE check_date >= {now} - INTERVAL {fleet.SCORE_LOOKBACK_DAYS} DAYS
                    AND check_date_day >= date({now} - INTERVAL {fleet.SCORE_LOOKBACK_DAYS} DAYS)
                GROUP BY channel_id
            )
            SELECT channel_id, channel_name, last_reading,
                {build_age_sql("last_reading", "MINUTE")} AS minutes_since_update, readings_last_24_hours, quality_score,
                CASE
                    WHEN {build_age_sql("last_reading", "HOUR")} > {fleet.STALE_HOURS} THEN 'STALE'
                    WHEN readings_last_24_hours < {fleet.MIN_DAILY_READINGS} THEN 'LOW_VOLUME'
                    WHEN quality_score < {fleet.POOR_SCORE} THEN 'POOR_QUALITY'
                    WHEN quality_score >= {fleet.HEALTHY_SCORE} THEN 'HEALTHY'
                    ELSE 'FAIR'
                END AS health_status
            FROM {database}.channels LEFT JOIN volume USING (channel_id) LEFT JOIN scores USING (channel_id)
            WHERE is_active
        """,
        "daily_rollup_report": f"""
            SELECT channel_id, channel_name, period_start, period_end, field1_avg, field1_min, field1_max,
                field2_avg, field2_min, field2_max, reading_count
            FROM {database}.rollups JOIN {database}.channels USING (channel_id)
            WHERE is_active AND aggregation_type = 'DAILY' AND period_start = CAST(period_start_day AS TIMESTAMP_NTZ)
        """,
        "cross_channel_comparison": f"""
            SELECT period_start, {pivot_columns} FROM {database}.daily_rollup_report GROUP BY period_start
        """,
    }
