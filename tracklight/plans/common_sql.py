"""Common table expressions shared by the reference queries. They define expected results and are not optimised."""

VALID = """
valid AS (
    SELECT *, final_lon AS lon, final_lat AS lat, epoch_us(arrived_at) AS arrival, epoch_us(event_timestamp) AS dated
    FROM staged_positions
    WHERE train_id IS NOT NULL AND event_timestamp IS NOT NULL AND isfinite(final_lat) AND isfinite(final_lon)
      AND length(train_id) <= 100 AND coalesce(length(route_id), 0) <= 10
      AND coalesce(length(current_status), 0) <= 50 AND coalesce(length(current_stop_id), 0) <= 50
)"""

DEDUPLICATED = """
unrepeated AS (
    SELECT * FROM staged_positions
    QUALIFY coalesce(epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (
        PARTITION BY train_id, route_id, current_status, current_stop_id, event_timestamp, final_lat, final_lon
        ORDER BY arrived_at, seq) > 600000000, true)
)"""

# Pair each valid row with earlier rows from other trains whose event time is under five minutes old when it arrives.
RECENT_PAIRS = f"""{VALID},
recent_pairs AS (
    SELECT r.seq, r.train_id, r.arrived_at, r.lon, r.lat,
           p.seq AS other_seq, p.train_id AS other_train, p.arrival AS other_arrival,
           p.lon AS other_lon, p.lat AS other_lat,
           (r.arrival - p.dated) / 1e6 AS age,
           sqrt((p.lon - r.lon) * (p.lon - r.lon) + (p.lat - r.lat) * (p.lat - r.lat)) AS distance
    FROM valid r JOIN valid p ON p.arrival <= r.arrival AND p.dated + 300000000 > r.arrival
    WHERE (p.arrival < r.arrival OR p.seq < r.seq) AND p.train_id <> r.train_id
)"""

CONTACTS = f"""{RECENT_PAIRS},
contacts AS (SELECT * FROM recent_pairs WHERE age < 120 AND distance <= 0.0027e0),
counted AS (
    SELECT valid.*, coalesce(n, 0) AS n, coalesce(trains, 0) AS trains
    FROM valid LEFT JOIN (SELECT seq, count(*) AS n, count(DISTINCT other_train) AS trains FROM contacts GROUP BY seq)
    USING (seq)
)"""

# Requires a ``points`` relation with ``lon`` and ``lat`` columns.
ZONE_HITS = r"""
rings AS (
    SELECT zone_id, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
    FROM (
        SELECT zone_id, [
            [[try_cast(v AS DOUBLE) FOR v IN regexp_extract_all(vertex, '\S+')] FOR vertex IN string_split(ring, ',')]
            FOR ring IN regexp_extract_all(wkt, '\(([^()]*)\)', 1)] AS rings
        FROM multiplier_zones
        WHERE regexp_full_match(wkt, '(?i)\s*polygon\s*\(\s*\([^()]*\)\s*(,\s*\([^()]*\)\s*)*\)\s*'))
),
readable AS (
    SELECT * FROM multiplier_zones WHERE zone_id IN (
        SELECT zone_id FROM rings GROUP BY zone_id
        HAVING bool_and(len(ring) >= 4 AND ring[1] = ring[-1]
                        AND list_bool_and([len(v) = 2 AND list_count(v) = 2 FOR v IN ring])))
),
edges AS (
    SELECT zone_id, ring_no, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM rings SEMI JOIN readable USING (zone_id))
),
ring_tests AS (
    SELECT lon, lat, zone_id, ring_no,
           count_if((y1 > lat) <> (y2 > lat) AND lon < x1 + (lat - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1 AS inside,
           bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
                   AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_edge
    FROM (SELECT DISTINCT lon, lat FROM points) JOIN edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
),
zone_hits AS (
    SELECT lon, lat, zone_id, multiplier FROM ring_tests JOIN readable USING (zone_id)
    GROUP BY ALL HAVING bool_or(inside AND ring_no = 1) AND NOT bool_or(on_edge OR (inside AND ring_no > 1))
)"""

SCORED = f"""{CONTACTS},
points AS (SELECT lon, lat FROM valid),
{ZONE_HITS},
scored AS (
    SELECT counted.*, coalesce(largest, 1) AS m, (10 + 50 * n) * m AS current_score, n >= 2 AS in_zone
    FROM counted LEFT JOIN (SELECT lon, lat, max(multiplier) AS largest FROM zone_hits GROUP BY ALL) USING (lon, lat)
)"""

MESSAGES = """
documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS doc
    FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
),
messages AS (
    SELECT message_id, published_at, doc IS NOT NULL AS readable,
           doc ->> 'train_id' AS train_id, doc ->> 'route_id' AS route_id,
           CASE WHEN json_type(doc, 'latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> 'latitude')::DOUBLE END AS latitude,
           CASE WHEN json_type(doc, 'longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> 'longitude')::DOUBLE END AS longitude,
           doc ->> 'current_status' AS current_status, doc ->> 'current_stop_id' AS current_stop_id,
           CASE WHEN json_type(doc, 'timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> 'timestamp' AS BIGINT) END AS timestamp
    FROM documents
)"""

STAGED_MESSAGES = f"""{MESSAGES},
staged_messages AS (
    SELECT message_id, published_at, train_id, route_id, current_status, current_stop_id,
           CASE WHEN timestamp BETWEEN 0 AND 253402300799 THEN to_timestamp(timestamp) END AS event_timestamp,
           CASE WHEN latitude = 0 THEN stop_lat ELSE latitude END AS final_lat,
           CASE WHEN longitude = 0 THEN stop_lon ELSE longitude END AS final_lon
    FROM messages LEFT JOIN stops ON stop_id = current_stop_id
)"""


def great_circle(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Return a SQL expression for the haversine distance between two points, in metres."""
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lon_term = f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    return f"(2 * 6371000 * atan2(sqrt({lat_term} + {lon_term}), sqrt(abs(1 - {lat_term} - {lon_term}))))"
