"""DuckDB reference SQL defining the expected results of the ``service`` queries."""

VISITS = """
standing AS (
    SELECT *, current_stop_id AS stop_id, epoch_us(event_timestamp) AS dated,
           coalesce(lag(current_stop_id) OVER train <> current_stop_id
                    OR dated - lag(dated) OVER train > 600000000, true) AS opens
    FROM staged_positions
    WHERE train_id <> '' AND event_timestamp IS NOT NULL AND current_status = 'STOPPED_AT'
      AND current_stop_id IN (SELECT stop_id FROM stops)
    WINDOW train AS (PARTITION BY train_id ORDER BY event_timestamp, seq)
),
visits AS (
    SELECT train_id, visit_no, stop_id, first(route_id ORDER BY dated, seq) AS route_id,
           min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
           (max(dated) - min(dated)) / 1e6 AS dwell_seconds, count(*) AS report_count,
           min(dated) AS began, first(seq ORDER BY dated, seq) AS seq
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY train_id ORDER BY dated, seq)::INT AS visit_no FROM standing)
    GROUP BY train_id, visit_no, stop_id
),
hops AS (
    SELECT a.seq, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, (b.began - a.began) / 1e6 AS seconds
    FROM visits a JOIN visits b ON b.train_id = a.train_id AND b.visit_no = a.visit_no + 1
    WHERE a.stop_id <> b.stop_id AND seconds BETWEEN 1 AND 1800
),
segments AS (
    SELECT from_stop_id, to_stop_id, count(*) AS hop_count, min(seconds) AS min_seconds, avg(seconds) AS mean_seconds,
           list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
           list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
    FROM hops GROUP BY from_stop_id, to_stop_id
)"""

STOP_VISITS = f"WITH {VISITS} SELECT * EXCLUDE (began, seq) FROM visits"

STOP_HEADWAYS = f"""
WITH {VISITS},
headways AS (
    SELECT stop_id, route_id, (began - lag(began) OVER platform) / 1e6 AS seconds FROM visits
    WINDOW platform AS (PARTITION BY stop_id, route_id ORDER BY began, seq)
    QUALIFY lag(train_id) OVER platform <> train_id AND seconds <= 3600
)
SELECT stop_id, route_id, count(*) AS headway_count, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds,
       count(*) FILTER (seconds < 120) AS bunched_count
FROM headways GROUP BY ALL"""

SEGMENT_TRAVEL_TIMES = f"WITH {VISITS} SELECT * FROM segments"

TRANSFER_CONNECTION_WAITS = f"""
WITH {VISITS},
calls AS (
    SELECT * FROM visits
    JOIN (SELECT stop_id, coalesce(min(parent_station), stop_id) AS station FROM stops GROUP BY stop_id) USING (stop_id)
),
links AS (
    SELECT from_stop_id, to_stop_id, greatest(coalesce(max(min_transfer_time), 0), 0) AS walk FROM transfers
    WHERE from_stop_id <> to_stop_id AND transfer_type IS DISTINCT FROM 3 GROUP BY ALL
),
arrivals AS (SELECT * FROM links JOIN calls ON station = from_stop_id),
waits AS (
    SELECT from_stop_id, to_stop_id, a.seq, min(b.began - a.began) / 1e6 AS seconds
    FROM arrivals a JOIN calls b ON b.station = to_stop_id
    WHERE b.train_id <> a.train_id AND (b.began - a.began) / 1e6 BETWEEN walk AND 1800 GROUP BY ALL
)
SELECT from_stop_id, to_stop_id, count(*) AS arrival_count, count(seconds) AS connected_count,
       avg(seconds) AS mean_wait_seconds
FROM arrivals LEFT JOIN waits USING (from_stop_id, to_stop_id, seq) GROUP BY ALL"""

PEAK_TRAINS_IN_SERVICE = """
WITH reports AS (
    SELECT DISTINCT route_id, train_id, epoch_us(event_timestamp) AS began FROM staged_positions
    WHERE train_id <> '' AND event_timestamp IS NOT NULL
),
instants AS (
    SELECT *, count(DISTINCT train_id) OVER (
                  PARTITION BY route_id ORDER BY began RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW) AS in_service,
           least(lead(began) OVER (PARTITION BY route_id, train_id ORDER BY began) - began, 600000000) AS covered
    FROM reports
)
SELECT route_id, max(in_service) AS peak_trains,
       make_timestamptz(first(began ORDER BY in_service DESC, began)) AS peak_at,
       count(DISTINCT train_id) AS train_count, sum(covered) / 1e6 AS service_seconds
FROM instants GROUP BY route_id"""

REPORT_LATENESS_PROFILE = """
SELECT to_timestamp(floor(epoch_us(arrived_at) / 3600e6) * 3600) AS hour_start, route_id, count(*) AS report_count,
       count(*) FILTER (lateness IS NULL) AS untimed_count, count(*) FILTER (lateness < 0) AS future_count,
       count(*) FILTER (lateness >= 0 AND lateness < 120) AS fresh_count,
       count(*) FILTER (lateness BETWEEN 120 AND 600) AS stale_count, count(*) FILTER (lateness > 600) AS expired_count,
       median(lateness) AS median_lateness
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(event_timestamp)) / 1e6 AS lateness FROM staged_positions)
GROUP BY ALL"""
