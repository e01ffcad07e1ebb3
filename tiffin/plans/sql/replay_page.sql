-- First 100 distinct records per shard at or after 2026-11-26 00:00 UTC, with cursors.
WITH rows AS (SELECT DISTINCT * FROM order_log WHERE arrival_ts >= TIMESTAMPTZ '2026-11-26 00:00:00+00'),
page AS (SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY sequence_number) AS position FROM rows)
SELECT shard_id, CAST(position AS INTEGER) AS position, sequence_number, partition_key, arrival_ts, data,
       max(sequence_number) OVER (PARTITION BY shard_id) AS next_cursor
FROM page WHERE position <= 100
