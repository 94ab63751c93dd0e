SELECT CAST(55000000 AS BIGINT) AS chunk_start, CAST(56000000 AS BIGINT) AS chunk_end,
       CAST(count(*) AS BIGINT) AS rows_loaded
FROM booking WHERE booking_id >= 55000000 AND booking_id < 56000000
