"""DuckDB reference SQL defining the expected results of the ``streams`` queries once all input is processed."""

from tracklight.plans.common_sql import (
    MESSAGES,
    SCORED,
    STAGED_MESSAGES,
    DEDUPLICATED,
    VALID,
    ZONE_HITS,
)
from tracklight.plans.scoring_sql import LIVE_TRACKER

TOPIC_TO_STAGING_STREAM = (
    f"WITH {STAGED_MESSAGES} SELECT * EXCLUDE (published_at) FROM staged_messages"
)

# Rows fanned out by a duplicate stop belong to the same train, so giving them distinct seq values changes no counts.
TOPIC_TO_TRACKER_STREAM = f"""
WITH {STAGED_MESSAGES},
staged_positions AS (
    SELECT *, published_at AS arrived_at, row_number() OVER (ORDER BY message_id, final_lat, final_lon) AS seq
    FROM staged_messages
)
SELECT * FROM ({LIVE_TRACKER})"""

# Facts retained in the database at the end of the run. Fact ids are omitted because their values are unspecified.
LIVE_MAP_FACTS = f"""
WITH {STAGED_MESSAGES},
staged_positions AS (
    SELECT *, published_at AS arrived_at, row_number() OVER (ORDER BY message_id, final_lat, final_lon) AS seq
    FROM staged_messages
),
{SCORED}
SELECT message_id, train_id, route_id, current_status, current_stop_id, event_timestamp, lon, lat, current_score,
       in_zone, row_number() OVER (PARTITION BY train_id ORDER BY dated DESC, arrival DESC, seq DESC) = 1 AS on_map
FROM scored WHERE dated >= (SELECT max(arrival) FROM valid) - 600000000"""

STREAM_SCORE_POSITIONS = f"""
WITH {SCORED} SELECT seq, train_id, n AS proximity_count, m AS multiplier, current_score, in_zone FROM scored"""

STREAM_TRAIN_SCORE_TOTALS = f"""
WITH {SCORED}
SELECT train_id, count(*) AS report_count, sum(current_score)::BIGINT AS total_score, max(current_score) AS best_score,
       rank() OVER (ORDER BY total_score DESC) AS standing
FROM scored GROUP BY train_id"""

STREAM_ROLLING_RETENTION = f"""
WITH {VALID}
SELECT seq, train_id, route_id, current_status, current_stop_id, event_timestamp, lon, lat
FROM valid WHERE dated >= (SELECT max(arrival) FROM valid) - 600000000"""

STREAM_TRACKER_UPSERT = f"""
WITH {VALID}
SELECT train_id, route_id, current_status, current_stop_id, event_timestamp, lon, lat, seq,
       dated >= max(arrival) OVER () - 600000000 AS live
FROM valid QUALIFY row_number() OVER (PARTITION BY train_id ORDER BY dated DESC, arrival DESC, seq DESC) = 1"""

STREAM_REPORT_DEDUP = f"WITH {DEDUPLICATED} SELECT * FROM unrepeated"

STREAM_ROUTE_ACTIVITY = """
SELECT to_timestamp(began) AS window_start, route_id, count(*) AS report_count, count(DISTINCT train_id) AS train_count,
       count(*) FILTER (current_status = 'STOPPED_AT') AS stopped_count,
       count(*) FILTER (epoch_us(arrived_at) >= (began + 300) * 1e6) AS late_count
FROM (SELECT *, floor(epoch_us(event_timestamp) / 300e6) * 300 AS began FROM staged_positions)
WHERE train_id IS NOT NULL AND epoch_us(arrived_at) - epoch_us(event_timestamp) <= 600000000
GROUP BY began, route_id"""

STREAM_STOP_OCCUPANCY = f"""
WITH {MESSAGES}
SELECT to_timestamp((floor(epoch_us(published_at) / 30e6) - steps_back) * 30) AS window_start, current_stop_id,
       count(DISTINCT train_id) AS train_count, count(*) AS message_count
FROM (SELECT *, unnest([0, 1, 2, 3]) AS steps_back FROM messages WHERE train_id <> '' AND current_stop_id <> '')
GROUP BY ALL HAVING train_count >= 3"""

STREAM_TRAIN_SESSIONS = """
WITH marked AS (
    SELECT *, coalesce(epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER train > 600000000, true) AS opens
    FROM staged_positions WHERE train_id <> '' WINDOW train AS (PARTITION BY train_id ORDER BY arrived_at, seq)
)
SELECT train_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS report_count,
       first(current_stop_id ORDER BY arrived_at, seq) AS first_stop_id,
       last(current_stop_id ORDER BY arrived_at, seq) AS last_stop_id,
       epoch_us(ended_at) < (SELECT epoch_us(max(arrived_at)) FROM marked) - 600000000 AS closed
FROM (SELECT *, count_if(opens) OVER (PARTITION BY train_id ORDER BY arrived_at, seq) AS spell FROM marked)
GROUP BY train_id, spell"""

STREAM_STALLED_TRAIN_ALERTS = """
WITH marked AS (
    SELECT *, coalesce(lag(current_stop_id) OVER train <> current_stop_id
                       OR epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER train > 600000000, true) AS opens
    FROM staged_positions WHERE train_id <> '' AND current_stop_id <> ''
    WINDOW train AS (PARTITION BY train_id ORDER BY arrived_at, seq)
),
stays AS (
    SELECT *, min(arrived_at) OVER one_stay AS stalled_since, row_number() OVER one_stay AS report_count
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY train_id ORDER BY arrived_at, seq) AS stay FROM marked)
    WINDOW one_stay AS (PARTITION BY train_id, stay ORDER BY arrived_at, seq)
)
SELECT seq, train_id, current_stop_id, stalled_since, arrived_at AS alerted_at, report_count
FROM stays WHERE epoch_us(arrived_at) - epoch_us(stalled_since) >= 300000000
QUALIFY report_count = min(report_count) OVER (PARTITION BY train_id, stay)"""

STREAM_ZONE_CROSSINGS = f"""
WITH points AS (
    SELECT *, final_lon AS lon, final_lat AS lat, lag(final_lon) OVER train AS lon0, lag(final_lat) OVER train AS lat0
    FROM staged_positions WHERE train_id <> '' AND isfinite(final_lon) AND isfinite(final_lat)
    WINDOW train AS (PARTITION BY train_id ORDER BY arrived_at, seq)
),
{ZONE_HITS},
inside AS (SELECT seq, zone_id, train_id, arrived_at FROM points JOIN zone_hits USING (lon, lat)),
was_inside AS (SELECT seq, zone_id, train_id, arrived_at FROM points JOIN zone_hits z ON z.lon = lon0 AND z.lat = lat0)
SELECT *, 'enter' AS crossing FROM (FROM inside EXCEPT FROM was_inside)
UNION ALL
SELECT *, 'exit' FROM (FROM was_inside EXCEPT FROM inside)"""
