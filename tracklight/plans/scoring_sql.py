"""DuckDB reference SQL defining the expected results of the ``scoring`` queries."""

from tracklight.plans.common_sql import SCORED, DEDUPLICATED, VALID

FACT_CONSTRAINT_REJECTS = """
SELECT seq, train_id, CASE
    WHEN final_lat IS NULL OR final_lon IS NULL THEN 'unlocated'
    WHEN NOT (isfinite(final_lat) AND isfinite(final_lon)) THEN 'not_finite'
    WHEN train_id IS NULL THEN 'missing_train'
    WHEN event_timestamp IS NULL THEN 'missing_time'
    WHEN length(train_id) > 100 THEN 'train_too_long'
    WHEN length(route_id) > 10 THEN 'route_too_long'
    WHEN length(current_status) > 50 THEN 'status_too_long'
    WHEN length(current_stop_id) > 50 THEN 'stop_too_long' END AS reason
FROM staged_positions WHERE reason IS NOT NULL"""

STAGING_TO_SPATIAL_FACTS = f"""
WITH {VALID}
SELECT seq, seq AS id, train_id, route_id, current_status, current_stop_id, event_timestamp, lon, lat, 4326 AS srid,
       'SAFE' AS potato_status, arrived_at AS processed_at, 0::BIGINT AS current_score, false AS in_zone
FROM valid"""

SCORE_POSITIONS = f"""
WITH {SCORED}
SELECT seq, train_id, route_id, current_status, current_stop_id, event_timestamp, lon, lat,
       n AS proximity_count, m AS multiplier, current_score, in_zone
FROM scored"""

LIVE_TRACKER = f"""
WITH {SCORED}
SELECT train_id, route_id, current_status, current_stop_id, event_timestamp, lon, lat, current_score, in_zone
FROM scored WHERE dated >= (SELECT max(arrival) FROM valid) - 600000000
QUALIFY row_number() OVER (PARTITION BY train_id ORDER BY dated DESC, arrival DESC, seq DESC) = 1"""

SCORE_LEADERBOARD = f"""
SELECT row_number() OVER (ORDER BY current_score DESC, train_id)::INT AS standing, train_id, route_id, current_score
FROM ({LIVE_TRACKER}) QUALIFY standing <= 10"""

ROUTE_HOURLY_LEADERBOARD = f"""
WITH {SCORED},
totals AS (
    SELECT to_timestamp(floor(arrival / 3600e6) * 3600) AS hour_start, route_id, train_id,
           sum(current_score)::BIGINT AS total_score, count(*) AS report_count
    FROM scored GROUP BY ALL
)
SELECT hour_start, route_id,
       row_number() OVER (PARTITION BY hour_start, route_id ORDER BY total_score DESC, train_id)::INT AS standing,
       train_id, total_score, report_count
FROM totals QUALIFY standing <= 3"""

SCORE_ROLLUP = f"""
WITH {SCORED}
SELECT ['day_route', 'day', 'route', 'all'][grouping(day, route_id) + 1] AS level, day, route_id,
       count(*) AS report_count, count(DISTINCT train_id) AS train_count, count(*) FILTER (in_zone) AS crowded_count,
       sum(current_score)::BIGINT AS total_score, sum((10 + 50 * n) * (m - 1))::BIGINT AS zone_bonus
FROM (SELECT *, make_timestamp(arrival)::DATE AS day FROM scored)
GROUP BY CUBE (day, route_id) HAVING count(*) > 0"""

TRACKER_GHOST_TRAINS = f"""
WITH {VALID},
shown AS (
    SELECT *, max(arrival) OVER () AS clock, max(arrived_at) OVER (PARTITION BY train_id) AS last_heard,
           row_number() OVER (PARTITION BY train_id ORDER BY arrival DESC, seq DESC) - 1 AS hidden_count
    FROM valid QUALIFY row_number() OVER (PARTITION BY train_id ORDER BY dated DESC, arrival DESC, seq DESC) = 1
)
SELECT train_id, seq AS shown_seq, event_timestamp AS shown_event, last_heard, hidden_count,
       epoch_us(last_heard) < clock - 600000000 AS silent
FROM shown WHERE dated > clock"""

_ROUTE_TOTALS = f"""
WITH {SCORED}
SELECT route_id, count(*) AS report_count, count(*) FILTER (in_zone) AS crowded_count,
       sum(current_score)::BIGINT AS total_score
FROM scored GROUP BY route_id"""

REPEAT_SCORE_INFLATION = f"""
SELECT whole.*, kept.report_count AS kept_report_count, kept.crowded_count AS kept_crowded_count,
       kept.total_score AS kept_total_score
FROM ({_ROUTE_TOTALS}) whole
JOIN (WITH {DEDUPLICATED} FROM (WITH staged_positions AS (FROM unrepeated) FROM ({_ROUTE_TOTALS}))) kept
ON whole.route_id IS NOT DISTINCT FROM kept.route_id"""
