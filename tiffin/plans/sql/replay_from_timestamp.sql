-- Log rows that arrived at or after 2026-11-28 12:00 UTC.
SELECT * FROM order_log WHERE arrival_ts >= TIMESTAMPTZ '2026-11-28 12:00:00+00'
