"""DuckDB reference SQL defining the expected results of the ``zones`` queries."""

from tracklight.plans.common_sql import ZONE_HITS
from tracklight.plans.streams_sql import STREAM_ZONE_CROSSINGS

_POSITIONS_IN_ZONES = f"""
points AS (
    SELECT *, final_lon AS lon, final_lat AS lat FROM staged_positions WHERE isfinite(final_lon) AND isfinite(final_lat)
),
{ZONE_HITS},
in_zones AS (SELECT * FROM points JOIN zone_hits USING (lon, lat))"""

ZONE_TABLE_LOAD = f"""
WITH {_POSITIONS_IN_ZONES},
outlines AS (
    SELECT zone_id, (max(ring_no) - 1)::INT AS hole_count, count(*)::INT AS point_count,
           min(v[1]) FILTER (ring_no = 1) AS min_lon, min(v[2]) FILTER (ring_no = 1) AS min_lat,
           max(v[1]) FILTER (ring_no = 1) AS max_lon, max(v[2]) FILTER (ring_no = 1) AS max_lat
    FROM (SELECT zone_id, ring_no, unnest(ring) AS v FROM rings SEMI JOIN readable USING (zone_id)) GROUP BY zone_id
)
SELECT zone_id, zone_name, multiplier, copies, hole_count IS NOT NULL AS readable,
       hole_count, point_count, min_lon, min_lat, max_lon, max_lat
FROM (SELECT min(zone_id) AS zone_id, zone_name, multiplier, count(*) AS copies
      FROM multiplier_zones GROUP BY zone_name, multiplier, wkt)
LEFT JOIN outlines USING (zone_id)"""

ZONE_CONTAINMENT_PAIRS = f"""
WITH {_POSITIONS_IN_ZONES}
SELECT seq, zone_id, multiplier,
       multiplier IS NOT NULL
       AND row_number() OVER (PARTITION BY seq ORDER BY multiplier DESC NULLS LAST, zone_id) = 1 AS decisive
FROM in_zones"""

ZONE_HOURLY_ACTIVITY = f"""
WITH {_POSITIONS_IN_ZONES}
SELECT zone_id, to_timestamp(floor(epoch_us(arrived_at) / 3600e6) * 3600) AS hour_start, zone_name,
       count(seq) AS report_count, count(DISTINCT train_id) AS train_count,
       count(*) FILTER (current_status = 'STOPPED_AT') AS stopped_count
FROM readable LEFT JOIN (SELECT * FROM in_zones WHERE train_id IS NOT NULL) USING (zone_id) GROUP BY ALL"""

ZONE_STAYS = f"""
SELECT train_id, zone_id, (row_number() OVER visits + 1) // 2 AS stay_no, arrived_at AS entered_at,
       lead(arrived_at) OVER visits AS left_at, (epoch_us(left_at) - epoch_us(entered_at)) / 1e6 AS seconds
FROM ({STREAM_ZONE_CROSSINGS})
WINDOW visits AS (PARTITION BY train_id, zone_id ORDER BY arrived_at, seq)
QUALIFY crossing = 'enter'
"""
