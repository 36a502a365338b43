"""DuckDB reference SQL for the ``backlog`` queries."""

from tracklight.plans.common_sql import CONTACTS, VALID

_REPORT_COLUMNS = "train_id, route_id, current_status, current_stop_id, event_timestamp, final_lat, final_lon"

_RECORDS = r"""
payloads AS (
    SELECT *,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc,
           doc ->> 'event_timestamp' AS iso
    FROM backlog_records
),
records AS (
    SELECT record_id, batch_id, diverted_at, doc IS NOT NULL AS readable,
           doc ->> 'train_id' AS train_id, doc ->> 'route_id' AS route_id,
           doc ->> 'current_status' AS current_status, doc ->> 'current_stop_id' AS current_stop_id,
           try_cast(CASE
               WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?') THEN iso || 'Z'
               WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)') THEN iso
           END AS TIMESTAMPTZ) AS event_timestamp,
           CASE WHEN json_type(doc, 'final_lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> 'final_lat')::DOUBLE END AS final_lat,
           CASE WHEN json_type(doc, 'final_lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> 'final_lon')::DOUBLE END AS final_lon
    FROM payloads
)"""

_OUTCOMES = f"""{_RECORDS},
outcomes AS (
    SELECT r.*, CASE WHEN readable THEN first_seq END AS stored_seq, CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN first_seq IS NOT NULL THEN 'stored'
        WHEN row_number() OVER (PARTITION BY readable, r.report ORDER BY diverted_at, record_id) > 1 THEN 'repeat'
        ELSE 'inserted' END AS outcome
    FROM (SELECT *, struct_pack({_REPORT_COLUMNS}) AS report FROM records) r
    LEFT JOIN (SELECT struct_pack({_REPORT_COLUMNS}) AS report, min(seq) AS first_seq FROM staged_positions GROUP BY 1) s
    ON r.report IS NOT DISTINCT FROM s.report
)"""

BACKLOG_BULK_REPLAY = (
    f"WITH {_RECORDS} SELECT record_id, {_REPORT_COLUMNS} FROM records WHERE readable"
)

BACKLOG_ORDERED_REPLAY = f"""
WITH {_RECORDS}
SELECT record_id, batch_id, row_number() OVER (ORDER BY diverted_at, record_id) AS delivery_position,
       count(*) OVER () - delivery_position AS pending_after, train_id, event_timestamp
FROM records WHERE readable"""

BACKLOG_RECONCILE_MERGE = (
    f"WITH {_OUTCOMES} SELECT record_id, batch_id, outcome, stored_seq FROM outcomes"
)

BACKLOG_PROXIMITY_REPAIR = f"""
WITH {CONTACTS}, {_OUTCOMES},
missed AS (
    SELECT * FROM outcomes
    WHERE outcome = 'inserted' AND length(train_id) <= 100 AND coalesce(length(route_id), 0) <= 10
      AND coalesce(length(current_status), 0) <= 50 AND coalesce(length(current_stop_id), 0) <= 50
)
SELECT seq, r.train_id, n AS old_count, n + count(*) AS new_count, n < 2 AND new_count >= 2 AS newly_crowded
FROM counted r JOIN missed p ON epoch_us(p.diverted_at) < arrival AND epoch_us(p.event_timestamp) + 120000000 > arrival
WHERE p.train_id <> r.train_id
  AND sqrt((p.final_lon - lon) * (p.final_lon - lon) + (p.final_lat - lat) * (p.final_lat - lat)) <= 0.0027e0
GROUP BY seq, r.train_id, n"""

BACKLOG_BATCH_AUDIT = f"""
WITH {_RECORDS},
staged_positions AS (SELECT *, diverted_at AS arrived_at FROM records),
{VALID}
SELECT batch_id, min(diverted_at) AS diverted_at, count(*) AS record_count,
       count(*) FILTER (NOT readable) AS unreadable_count, count(*) FILTER (readable AND copy > 1) AS repeat_count,
       count(*) FILTER (readable AND record_id NOT IN (SELECT record_id FROM valid)) AS invalid_count
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, readable, {_REPORT_COLUMNS}) AS copy FROM records)
GROUP BY batch_id"""
