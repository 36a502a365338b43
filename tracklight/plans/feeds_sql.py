"""DuckDB reference SQL for the ``feeds`` queries that do not require protobuf decoding."""

FEED_FROZEN_SPELLS = """
WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY feed_name ORDER BY fetched_at, snapshot_id)
              - row_number() OVER (PARTITION BY feed_name, content ORDER BY fetched_at, snapshot_id) AS spell
    FROM feed_snapshots WHERE status_code = 200 AND content IS NOT NULL
)
SELECT feed_name, first(snapshot_id ORDER BY fetched_at, snapshot_id) AS first_snapshot_id,
       min(fetched_at) AS frozen_from, max(fetched_at) AS frozen_until, count(*) AS snapshot_count,
       octet_length(content) AS content_bytes
FROM answers GROUP BY feed_name, content, spell
HAVING epoch_us(frozen_until) - epoch_us(frozen_from) >= 30000000"""
