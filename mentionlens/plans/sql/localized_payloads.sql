-- Payload times as UTC timestamps, epoch seconds and New York wall clock.
WITH t AS (
    SELECT id, fetched_at, make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS created_at FROM post_payloads
),
l AS (
    SELECT *, CAST(timezone('America/New_York', timezone('UTC', created_at)) AS TIMESTAMP) AS created_local FROM t
)
SELECT id, fetched_at, created_at, CAST(floor(epoch_us(created_at) / 1000000) AS BIGINT) AS epoch_seconds,
       created_local, CAST(created_local AS DATE) AS local_date,
       date_trunc('day', created_local + INTERVAL 12 HOUR) AS nearest_local_midnight
FROM l
