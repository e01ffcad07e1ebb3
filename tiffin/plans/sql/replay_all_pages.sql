WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY sequence_number) - 1 AS place
    FROM (SELECT DISTINCT * FROM order_log WHERE arrival_ts >= TIMESTAMPTZ '2026-11-26 00:00:00+00')
)
SELECT shard_id, place // 100 + 1 AS page, CAST(place % 100 + 1 AS INTEGER) AS position, sequence_number, partition_key,
       arrival_ts, data, max(sequence_number) OVER (PARTITION BY shard_id, place // 100) AS next_cursor
FROM placed
