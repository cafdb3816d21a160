-- Newest fifty fills of all, history and live feeds; price at four decimals, 0 as null
WITH f AS (
  SELECT 'all' AS feed, * FROM trades
  UNION ALL SELECT 'historical', * FROM trades WHERE block_number = 0
  UNION ALL SELECT 'live', * FROM trades WHERE block_number > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY traded_at DESC NULLS FIRST, tx_hash, log_index) AS pos FROM f
)
SELECT feed, CAST(pos AS INTEGER) AS position, tx_hash, log_index, maker, taker, usdc_amount,
       CASE WHEN price IS NULL OR price = 0 THEN NULL ELSE floor(price * 10000 + 0.5) / 10000 END AS price, traded_at
FROM r WHERE pos <= 50
