-- The newest hundred alerts
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, type, message) AS INTEGER) AS position,
       type, message, "timestamp", data
FROM alerts ORDER BY "timestamp" DESC, type, message LIMIT 100
