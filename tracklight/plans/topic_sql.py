"""DuckDB reference SQL defining the expected results of the ``topic`` queries."""

from tracklight.plans.common_sql import MESSAGES

TOPIC_MESSAGE_DECODE = f"WITH {MESSAGES} SELECT * EXCLUDE (published_at) FROM messages"

TOPIC_OFFSET_GAPS = """
SELECT topic_partition, lag(topic_offset) OVER log + 1 AS first_missing, topic_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count,
       lag(published_at) OVER log AS published_before, published_at AS published_after
FROM topic_messages WINDOW log AS (PARTITION BY topic_partition ORDER BY topic_offset, message_id)
QUALIFY missing_count > 0"""

COORDINATE_SOURCE_BY_ROUTE = f"""
WITH {MESSAGES},
classes AS (
    SELECT *, CASE
        WHEN latitude <> 0 AND longitude <> 0 THEN 'own'
        WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND EXISTS (
            SELECT 1 FROM stops WHERE stop_id = current_stop_id
            AND (latitude <> 0 OR stop_lat IS NOT NULL) AND (longitude <> 0 OR stop_lon IS NOT NULL)) THEN 'filled'
        ELSE 'unlocated' END AS class
    FROM messages WHERE readable
)
SELECT route_id, count(*) AS message_count, count(*) FILTER (class = 'own') AS own_count,
       count(*) FILTER (class = 'filled') AS filled_count,
       count(*) FILTER (class = 'filled' AND (latitude = 0) <> (longitude = 0)) AS one_axis_count,
       count(*) FILTER (class = 'unlocated') AS unlocated_count
FROM classes GROUP BY route_id"""

UNKNOWN_STOP_REPORT = f"""
WITH {MESSAGES}
SELECT current_stop_id, count(*) AS message_count,
       count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL AND 0 IN (latitude, longitude)) AS lost_count,
       count(DISTINCT train_id) AS train_count, min(published_at) AS first_seen, max(published_at) AS last_seen,
       (SELECT min(stop_id) FROM stops
        WHERE translate(trim(stop_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(trim(current_stop_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       ) AS suggested_stop_id
FROM messages ANTI JOIN stops ON stop_id = current_stop_id
WHERE current_stop_id IS NOT NULL GROUP BY current_stop_id"""

BACKLOG_DEPTH_BY_OUTAGE = """
WITH entries AS (SELECT * FROM sink_outages WHERE down_until > down_from),
starts AS (
    SELECT DISTINCT down_from AS began FROM entries e
    WHERE NOT EXISTS (SELECT 1 FROM entries o WHERE o.down_from < e.down_from AND o.down_until >= e.down_from)
),
outages AS (
    SELECT began AS down_from, max(down_until) AS down_until, count(*) AS entry_count
    FROM entries ASOF JOIN starts ON entries.down_from >= began GROUP BY began
),
diverted AS (
    SELECT down_from, down_until, entry_count, count(*) AS diverted_count,
           max(epoch_us(down_until) - epoch_us(published_at)) / 1e6 AS max_wait_seconds,
           avg(epoch_us(down_until) - epoch_us(published_at)) / 1e6 AS mean_wait_seconds
    FROM outages JOIN topic_messages ON published_at >= down_from AND published_at < down_until GROUP BY 1, 2, 3
)
SELECT *, sum(diverted_count) OVER (ORDER BY down_from)::BIGINT AS replayed_so_far FROM diverted"""
