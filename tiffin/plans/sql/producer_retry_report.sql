-- Identical payloads stored under two or more positions.
WITH rows AS (SELECT DISTINCT * FROM order_log),
g AS (
  SELECT data, count(*) AS copies, min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts,
         arg_min(shard_id, (arrival_ts, shard_id, sequence_number)) AS shard_id,
         arg_min(sequence_number, (arrival_ts, shard_id, sequence_number)) AS first_sequence_number,
         arg_min(partition_key, (arrival_ts, shard_id, sequence_number)) AS partition_key
  FROM rows GROUP BY data HAVING count(*) >= 2
)
SELECT shard_id, first_sequence_number, partition_key, copies, first_arrival_ts, last_arrival_ts,
       (epoch_us(last_arrival_ts) - epoch_us(first_arrival_ts)) / 1e6 AS spread_seconds
FROM g
