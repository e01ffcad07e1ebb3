-- Distinct records and payload bytes per shard per UTC minute of arrival.
SELECT shard_id, date_trunc('minute', arrival_ts) AS minute, count(*) AS records, sum(octet_length(data)) AS payload_bytes
FROM (SELECT DISTINCT * FROM order_log) l
GROUP BY 1, 2
