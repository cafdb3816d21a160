-- Newest 200 trades of each watched wallet
WITH a AS (SELECT DISTINCT lower(trim(address)) AS address FROM watchlist),
r AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.maker ORDER BY traded_at DESC NULLS FIRST, tx_hash, log_index) AS pos
  FROM trades t JOIN a ON t.maker = a.address
)
SELECT maker AS address, CAST(pos AS INTEGER) AS position, tx_hash, log_index, condition_id, usdc_amount,
       CASE WHEN price IS NULL OR price = 0 THEN NULL ELSE floor(price * 10000 + 0.5) / 10000 END AS price, traded_at
FROM r WHERE pos <= 200
