"""DuckDB reference SQL for the ``maps`` queries."""

from tracklight.plans.common_sql import VALID, great_circle
from tracklight.plans.schedule_sql import LINE_POINTS

_ON_GLOBE = """
on_globe AS (
    SELECT *, final_lon AS lon, final_lat AS lat FROM staged_positions
    WHERE final_lat BETWEEN -90 AND 90 AND final_lon BETWEEN -180 AND 180
)"""

MOVES = f"""{_ON_GLOBE},
moves AS (
    SELECT *, lag(seq) OVER track AS previous_seq, lag(dated) OVER track AS dated0,
           lag(lon) OVER track AS lon0, lag(lat) OVER track AS lat0
    FROM (
        SELECT *, epoch_us(event_timestamp) AS dated FROM on_globe WHERE train_id <> '' AND event_timestamp IS NOT NULL
        QUALIFY seq = max(seq) OVER (PARTITION BY train_id, event_timestamp))
    WINDOW track AS (PARTITION BY train_id ORDER BY dated)
)"""

TRACKER_PLAYBACK = f"""
WITH {VALID},
frames AS (
    SELECT unnest(generate_series(ceil(min(arrival) / 60e6)::BIGINT, floor(max(arrival) / 60e6)::BIGINT))
           * 60000000 AS frame
    FROM valid
)
SELECT make_timestamptz(frame) AS frame_at, train_id, seq, event_timestamp, lon, lat
FROM frames JOIN valid ON arrival <= frame AND dated + 600000000 >= frame
QUALIFY row_number() OVER (PARTITION BY frame, train_id ORDER BY dated DESC, arrival DESC, seq DESC) = 1"""

DENSITY_GRID = f"""
WITH {_ON_GLOBE}
SELECT cells_per_degree, floor(lon * cells_per_degree)::INT AS cell_x, floor(lat * cells_per_degree)::INT AS cell_y,
       count(*) AS report_count, count(DISTINCT train_id) AS train_count, avg(lon) AS mean_lon, avg(lat) AS mean_lat
FROM (SELECT *, unnest([64, 256, 1024]) AS cells_per_degree FROM on_globe) GROUP BY ALL"""

POSITION_HOTSPOTS = f"""
WITH RECURSIVE {_ON_GLOBE},
placed AS (
    SELECT *, to_timestamp(floor(epoch_us(arrived_at) / 3600e6) * 3600) AS hour_start,
           floor(lon * 256)::INT AS x, floor(lat * 256)::INT AS y
    FROM on_globe WHERE train_id <> ''
),
dense AS (SELECT hour_start, x, y FROM placed GROUP BY ALL HAVING count(DISTINCT train_id) >= 3),
touching AS (
    SELECT a.*, b.x AS next_x, b.y AS next_y FROM dense a JOIN dense b USING (hour_start)
    WHERE abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1
),
reach AS (
    SELECT *, [x, y] AS origin FROM dense
    UNION
    SELECT hour_start, next_x, next_y, origin FROM reach JOIN touching USING (hour_start, x, y)
    WHERE origin < [next_x, next_y]
)
SELECT hour_start, origin[1] AS cell_x, origin[2] AS cell_y, count(DISTINCT (x, y)) AS cell_count,
       count(*) AS report_count, count(DISTINCT train_id) AS train_count,
       min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
FROM placed JOIN (SELECT hour_start, x, y, min(origin) AS origin FROM reach GROUP BY ALL) USING (hour_start, x, y)
GROUP BY ALL"""

NEAREST_STATION_SNAP = f"""
WITH {_ON_GLOBE},
nearest AS (
    SELECT lon, lat, (
        SELECT min(struct_pack(
            distance := sqrt((lon - stop_lon) * (lon - stop_lon) + (lat - stop_lat) * (lat - stop_lat)), stop_id))
        FROM stops
        WHERE location_type = 1 AND stop_id IS NOT NULL AND isfinite(stop_lon) AND isfinite(stop_lat)) AS best
    FROM (SELECT DISTINCT lon, lat FROM on_globe)
)
SELECT seq, best.stop_id AS station_id, best.distance,
       EXISTS (SELECT 1 FROM stops s WHERE s.stop_id = current_stop_id AND parent_station = best.stop_id) AS agrees
FROM on_globe JOIN nearest USING (lon, lat)"""

SHAPE_SNAP = f"""
WITH {_ON_GLOBE}, {LINE_POINTS},
on_trips AS (
    SELECT seq, shape_id, lon AS x, lat AS y FROM on_globe
    JOIN (SELECT trip_id AS train_id, min(shape_id) AS shape_id FROM trips GROUP BY trip_id) USING (train_id)
),
projections AS (
    SELECT *, lon - lon0 AS dx, lat - lat0 AS dy,
           coalesce(((x - lon0) * dx + (y - lat0) * dy) / nullif(dx * dx + dy * dy, 0), 0) AS share,
           CASE WHEN share <= 0 THEN lon0 WHEN share >= 1 THEN lon ELSE lon0 + share * dx END AS snap_lon,
           CASE WHEN share <= 0 THEN lat0 WHEN share >= 1 THEN lat ELSE lat0 + share * dy END AS snap_lat
    FROM (SELECT DISTINCT shape_id, x, y FROM on_trips) JOIN line_points USING (shape_id) WHERE lon0 IS NOT NULL
),
nearest AS (
    SELECT shape_id, x, y, min(struct_pack(
        distance := sqrt((x - snap_lon) * (x - snap_lon) + (y - snap_lat) * (y - snap_lat)),
        place, snap_lon, snap_lat)) AS best
    FROM projections GROUP BY ALL
)
SELECT seq, shape_id, best.snap_lon, best.snap_lat, best.distance > 0.0027e0 AS off_route
FROM on_trips JOIN nearest USING (shape_id, x, y)"""

POSITION_JUMPS = f"""
WITH {MOVES}
SELECT seq, previous_seq, train_id, {great_circle("lon0", "lat0", "lon", "lat")} AS distance_m,
       (dated - dated0) / 1e6 AS seconds, distance_m / seconds AS speed_mps
FROM moves WHERE speed_mps > 40"""

TRACK_RESAMPLE = f"""
WITH {MOVES},
between_points AS (
    SELECT *, unnest(generate_series(floor(dated0 / 30e6)::BIGINT + 1, ceil(dated / 30e6)::BIGINT - 1))
              * 30000000 AS tick
    FROM moves WHERE dated - dated0 <= 120000000
)
SELECT train_id, event_timestamp AS tick_at, lon, lat, false AS interpolated FROM moves WHERE dated % 30000000 = 0
UNION ALL
SELECT train_id, make_timestamptz(tick), lon0 + (lon - lon0) * (tick - dated0) / (dated - dated0),
       lat0 + (lat - lat0) * (tick - dated0) / (dated - dated0), true
FROM between_points"""
