"""DuckDB reference SQL for the ``schedule`` queries."""

from tracklight.plans.common_sql import great_circle

_CSV = r"""
files AS (
    SELECT *, [
        [nullif(if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field), '')
         FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') IF line <> ''] AS lines
    FROM schedule_files
),
csv_records AS (
    SELECT file_id, publisher, release_id, file_name, lines[1] AS header,
           unnest(lines[2:]) AS fields, generate_subscripts(lines[2:], 1)::INT AS record_no
    FROM files
),
stop_records AS (
    SELECT *, fields[list_position(header, 'stop_id')] AS stop_id,
        fields[list_position(header, 'stop_name')] AS stop_name,
        try_cast(regexp_extract(fields[list_position(header, 'stop_lat')], '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS stop_lat,
        try_cast(regexp_extract(fields[list_position(header, 'stop_lon')], '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS stop_lon
    FROM csv_records WHERE file_name = 'stops.txt'
)"""

STATIC_SCHEDULE_LOAD = f"""
WITH {_CSV},
slots AS (
    SELECT publisher, max(release_id) AS newest,
           unnest(['agency', 'routes', 'shapes', 'stops', 'transfers', 'trips']) AS table_name
    FROM schedule_files GROUP BY publisher
)
SELECT s.publisher, table_name,
       CASE WHEN release_id = newest THEN 'loaded' WHEN release_id < newest THEN 'kept' ELSE 'missing' END AS status,
       release_id, len(lines[2:]) AS row_count,
       CASE WHEN release_id IS NOT NULL THEN coalesce(len(lines[1]), 0)::INT END AS column_count
FROM slots s LEFT JOIN files f ON f.publisher = s.publisher AND file_name = table_name || '.txt'
QUALIFY row_number() OVER (PARTITION BY s.publisher, table_name ORDER BY release_id DESC, file_id DESC) = 1"""

CSV_SCHEMA_INFERENCE = rf"""
WITH {_CSV},
header_fields AS (
    SELECT file_id, generate_subscripts(lines[1], 1)::INT AS column_no, unnest(lines[1]) AS name FROM files
),
cells AS (SELECT h.*, record_no, fields[column_no] AS v FROM header_fields h LEFT JOIN csv_records USING (file_id))
SELECT file_id, column_no, coalesce(name, '') AS column_name, CASE
           WHEN bool_and(regexp_full_match(v, '[+-]?\d+')) AND count(try_cast(v AS INT)) = count(v) THEN 'int'
           WHEN bool_and(regexp_full_match(v, '[+-]?\d+')) AND count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
           WHEN bool_and(regexp_full_match(v, '[+-]?\d+(\.\d+)?')) THEN 'double'
           ELSE 'string' END AS inferred_type,
       count(v) AS value_count, count(record_no) - count(v) AS null_count,
       inferred_type <> 'string' AND bool_or(regexp_matches(v, '^0\d')) AS loses_zeros
FROM cells GROUP BY file_id, column_no, name"""

STOPS_CSV_TYPED_LOAD = f"""
WITH {_CSV},
checked AS (
    SELECT *, CASE
        WHEN len(fields) <> len(header) THEN 'field_count'
        WHEN stop_id IS NULL THEN 'missing_id'
        WHEN (abs(stop_lat) <= 90 AND abs(stop_lon) <= 180) IS NOT TRUE THEN 'bad_coordinate' END AS fault
    FROM stop_records
)
SELECT file_id, record_no, publisher, stop_id, stop_name, stop_lat, stop_lon,
       coalesce(fault, CASE WHEN record_no > min(record_no) OVER (PARTITION BY file_id, stop_id, fault)
                            THEN 'repeated_id' END) AS reject_reason
FROM checked"""

STOPS_HISTORY_MERGE = f"""
WITH {_CSV},
listed AS (
    SELECT file_id, publisher, stop_id, first(struct_pack(stop_name, stop_lat, stop_lon) ORDER BY record_no) AS state
    FROM stop_records WHERE stop_id IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT publisher, stop_id, release_id, file_id, state
    FROM (SELECT DISTINCT publisher, stop_id FROM listed)
    JOIN (SELECT * FROM schedule_files WHERE file_name = 'stops.txt') USING (publisher)
    LEFT JOIN listed USING (file_id, publisher, stop_id)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY publisher, stop_id ORDER BY release_id, file_id)
)
SELECT publisher, stop_id, count(state) OVER stop::INT AS version_no, state.stop_name, state.stop_lat, state.stop_lon,
       release_id AS from_release, lead(release_id) OVER stop AS to_release,
       CASE WHEN lead(state) OVER stop IS NOT NULL THEN 'changed'
            WHEN to_release IS NOT NULL THEN 'dropped' END AS ended_by
FROM changes WINDOW stop AS (PARTITION BY publisher, stop_id ORDER BY release_id, file_id) QUALIFY state IS NOT NULL"""

STOPS_DATABASE_SNAPSHOT = "SELECT stop_id, stop_name, stop_lat, stop_lon, location_type, parent_station FROM stops"

SCHEDULE_INTEGRITY_CHECK = """
WITH ids(table_name, column_name, id_value) AS (
    SELECT 'stops', 'stop_id', stop_id FROM stops
    UNION ALL SELECT 'routes', 'route_id', route_id FROM routes
    UNION ALL SELECT 'trips', 'trip_id', trip_id FROM trips
),
offences AS (
    SELECT CASE WHEN id_value IS NULL THEN 'missing' ELSE 'repeated' END AS problem, * FROM ids
    QUALIFY id_value IS NULL OR count(*) OVER (PARTITION BY table_name, id_value) > 1
    UNION ALL SELECT 'dangling', 'trips', 'route_id', route_id FROM trips ANTI JOIN routes USING (route_id)
    UNION ALL SELECT 'dangling', 'trips', 'shape_id', shape_id FROM trips ANTI JOIN shapes USING (shape_id)
    UNION ALL SELECT 'dangling', 'stops', 'parent_station', s.parent_station
              FROM stops s ANTI JOIN stops p ON p.stop_id = s.parent_station
    UNION ALL SELECT 'dangling', 'transfers', 'from_stop_id', from_stop_id
              FROM transfers ANTI JOIN stops ON stop_id = from_stop_id
    UNION ALL SELECT 'dangling', 'transfers', 'to_stop_id', to_stop_id
              FROM transfers ANTI JOIN stops ON stop_id = to_stop_id
    UNION ALL SELECT 'unlocated', 'stops', 'stop_id', stop_id FROM stops WHERE stop_lat IS NULL OR stop_lon IS NULL
)
SELECT *, count(*) AS row_count FROM offences WHERE id_value IS NOT NULL OR problem = 'missing' GROUP BY ALL"""

LINE_POINTS = """
line_points AS (
    SELECT *, lag(lon) OVER line AS lon0, lag(lat) OVER line AS lat0
    FROM (
        SELECT shape_id, shape_pt_sequence AS place, shape_pt_lon AS lon, shape_pt_lat AS lat FROM shapes
        WHERE shape_id IS NOT NULL AND place IS NOT NULL AND isfinite(lon) AND isfinite(lat)
        QUALIFY row_number() OVER (PARTITION BY shape_id, place ORDER BY lat, lon) = 1)
    WINDOW line AS (PARTITION BY shape_id ORDER BY place)
)"""

SHAPE_LINES = f"""
WITH {LINE_POINTS}
SELECT shape_id, count(*) AS point_count, arg_min(lon, place) AS start_lon, arg_min(lat, place) AS start_lat,
       arg_max(lon, place) AS end_lon, arg_max(lat, place) AS end_lat,
       coalesce(sum({great_circle("lon0", "lat0", "lon", "lat")}), 0) AS length_m,
       (SELECT count(DISTINCT trip_id) FROM trips WHERE trips.shape_id = line_points.shape_id) AS trip_count
FROM line_points GROUP BY shape_id"""

STATION_COMPLEXES = """
WITH RECURSIVE named(a, b) AS (
    SELECT stop_id, parent_station FROM stops
    UNION ALL SELECT from_stop_id, to_stop_id FROM transfers WHERE transfer_type IS DISTINCT FROM 3
),
listed AS (SELECT * FROM named WHERE a IN (SELECT stop_id FROM stops) AND b IN (SELECT stop_id FROM stops)),
links AS (SELECT a, b FROM listed UNION ALL SELECT b, a FROM listed),
reach AS (
    SELECT stop_id, stop_id AS reached FROM stops WHERE stop_id IS NOT NULL
    UNION SELECT stop_id, b FROM reach JOIN links ON a = reached
)
SELECT stop_id, min(reached) AS complex_id, count(*) AS complex_size FROM reach GROUP BY stop_id"""

POSITION_SCHEDULE_ENRICH = """
SELECT seq, count(trip_id) > 0 AS scheduled, min(trip_headsign) AS trip_headsign, min(direction_id) AS direction_id,
       min(route_long_name) AS route_long_name, min(route_color) AS route_color,
       min(stop_name) AS stop_name, min(parent_station) AS parent_station
FROM staged_positions p
LEFT JOIN trips ON trip_id = train_id
LEFT JOIN routes ON routes.route_id = p.route_id
LEFT JOIN stops ON stop_id = current_stop_id
GROUP BY seq"""

TRIP_COVERAGE_BY_ROUTE = """
WITH listed AS (SELECT DISTINCT route_id, trip_id, 1 AS is_listed FROM trips WHERE route_id <> '' AND trip_id <> ''),
reported AS (
    SELECT DISTINCT route_id, train_id AS trip_id, 1 AS is_reported FROM staged_positions
    WHERE route_id <> '' AND train_id <> ''
)
SELECT route_id, count(is_listed) AS listed_count, count(is_reported) AS reported_count,
       count(is_listed + is_reported) AS seen_count, listed_count - seen_count AS unseen_count,
       reported_count - seen_count AS unlisted_count, seen_count / nullif(listed_count, 0) AS coverage
FROM listed FULL JOIN reported USING (route_id, trip_id) GROUP BY route_id"""
