"""DuckDB reference SQL for the model-independent output of the ``predictions`` queries."""

from tracklight.plans.common_sql import CONTACTS

CROWDING_TEST_CASES = f"""
WITH {CONTACTS}
SELECT seq, EXISTS (
    SELECT 1 FROM counted later
    WHERE later.train_id = now.train_id AND (later.arrival, later.seq) > (now.arrival, now.seq)
      AND later.arrival <= now.arrival + 120000000 AND later.n >= 2) AS becomes_crowded
FROM counted now
WHERE n < 2 AND 5 * arrival > (SELECT epoch_us(min(arrived_at)) + 4 * epoch_us(max(arrived_at)) FROM staged_positions)
ORDER BY seq"""
