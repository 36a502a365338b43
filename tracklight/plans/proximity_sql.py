"""DuckDB reference SQL for the ``proximity`` queries."""

from tracklight.plans.common_sql import CONTACTS, RECENT_PAIRS, great_circle

DISTINCT_TRAIN_PROXIMITY = f"""
WITH {CONTACTS}
SELECT seq, train_id, n AS proximity_count, trains AS nearby_trains, n >= 2 AND trains = 1 AS inflated FROM counted"""

METRIC_PROXIMITY_COUNT = f"""
WITH {RECENT_PAIRS},
counts AS (
    SELECT seq, count(*) FILTER (distance <= 0.0027e0) AS by_degrees,
           count(*) FILTER ({great_circle("lon", "lat", "other_lon", "other_lat")} <= 300) AS by_metres
    FROM recent_pairs
    WHERE age < 120 AND abs(lat - other_lat) < 0.01
      AND abs(lat) <= 90 AND abs(other_lat) <= 90 AND abs(other_lon) <= 180
    GROUP BY seq
)
SELECT seq, coalesce(by_degrees, 0) AS degree_count, coalesce(by_metres, 0) AS metre_count,
       (degree_count >= 2) <> (metre_count >= 2) AS flag_differs
FROM valid LEFT JOIN counts USING (seq) WHERE abs(lat) <= 90 AND abs(lon) <= 180"""

PROXIMITY_PARAMETER_SWEEP = f"""
WITH {RECENT_PAIRS},
choices AS (
    SELECT *, unnest([60, 120, 300]) AS lookback_seconds FROM unnest([1350, 2700, 5400]) t(radius_microdegrees)
),
counts AS (
    SELECT radius_microdegrees, lookback_seconds, seq, count(*) AS n
    FROM (SELECT * FROM recent_pairs WHERE distance < 0.006)
    JOIN choices ON distance <= radius_microdegrees / 1e6 AND age < lookback_seconds
    GROUP BY ALL
)
SELECT radius_microdegrees, lookback_seconds, coalesce(sum(n), 0)::BIGINT AS total_count,
       coalesce(max(n), 0) AS max_count, (SELECT count(*) FROM valid) - count(n) AS alone_count,
       count(*) FILTER (n >= 2) AS crowded_count
FROM choices LEFT JOIN counts USING (radius_microdegrees, lookback_seconds)
GROUP BY radius_microdegrees, lookback_seconds"""

NEAREST_OTHER_TRAIN = f"""
WITH {CONTACTS},
nearest AS (
    SELECT seq, other_seq AS nearest_seq, other_train AS nearest_train_id, distance FROM contacts
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY distance, other_arrival DESC, other_seq DESC) = 1
)
SELECT seq, train_id, nearest_seq, nearest_train_id, distance FROM valid LEFT JOIN nearest USING (seq)"""

CROWDED_SPELLS = f"""
WITH {CONTACTS},
marked AS (
    SELECT *, coalesce(lag(n) OVER train < 2 OR arrival - lag(arrival) OVER train > 600000000, true) AS opens
    FROM counted WINDOW train AS (PARTITION BY train_id ORDER BY arrival, seq)
),
spells AS (
    SELECT *, count_if(opens) OVER (PARTITION BY train_id ORDER BY arrival, seq) AS spell FROM marked WHERE n >= 2
)
SELECT first(seq ORDER BY arrival, seq) AS first_seq, train_id, min(arrived_at) AS started_at,
       max(arrived_at) AS ended_at, count(*) AS report_count, max(n) AS peak_count
FROM spells GROUP BY train_id, spell"""

TRAIN_ENCOUNTERS = f"""
WITH {CONTACTS}
SELECT least(train_id, other_train) AS train_a, greatest(train_id, other_train) AS train_b,
       count(*) AS contact_count, count(*) FILTER (train_id < other_train) AS a_scored_count,
       min(arrived_at) AS first_contact, max(arrived_at) AS last_contact, min(distance) AS min_distance
FROM contacts GROUP BY train_a, train_b"""

ENCOUNTER_CLUSTERS = f"""
WITH RECURSIVE {CONTACTS},
met AS (
    SELECT DISTINCT to_timestamp(floor(epoch_us(arrived_at) / 600e6) * 600) AS window_start, train_id, other_train
    FROM contacts
),
links AS (SELECT * FROM met UNION SELECT window_start, other_train, train_id FROM met),
reach AS (
    SELECT window_start, train_id, train_id AS reached FROM links
    UNION
    SELECT r.window_start, r.train_id, l.other_train
    FROM reach r JOIN links l ON l.window_start = r.window_start AND l.train_id = r.reached
)
SELECT window_start, train_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL"""

# Recursing from every exposure is safe: a train's later exposures propagate no further than its earliest one.
POTATO_CONTACT_SPREAD = f"""
WITH RECURSIVE {CONTACTS},
passes AS MATERIALIZED (SELECT *, floor(epoch_us(arrived_at) / 3600e6) AS game FROM contacts),
exposures AS (
    (SELECT floor(arrival / 3600e6) AS game, train_id, arrived_at, seq, true AS starter FROM counted WHERE n >= 2
     QUALIFY row_number() OVER (PARTITION BY game ORDER BY arrival, seq) = 1)
    UNION
    SELECT p.game, p.train_id, p.arrived_at, p.seq, false
    FROM exposures e JOIN passes p ON p.game = e.game AND p.other_train = e.train_id
    WHERE (p.other_arrival, p.other_seq) >= (epoch_us(e.arrived_at), e.seq)
)
SELECT to_timestamp(game * 3600) AS hour_start, train_id, seq AS caught_seq, arrived_at AS caught_at, starter
FROM exposures QUALIFY row_number() OVER (PARTITION BY game, train_id ORDER BY arrived_at, seq) = 1"""
