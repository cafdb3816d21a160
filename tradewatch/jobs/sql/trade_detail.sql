-- One fill per requested hash, smallest position text first, with its market's resolution
WITH req AS (SELECT DISTINCT tx_hash FROM trade_versions),
r AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.tx_hash ORDER BY t.log_index) AS rn
  FROM trades t JOIN req ON t.tx_hash = req.tx_hash
)
SELECT r.tx_hash, r.log_index, r.maker, r.taker, r.usdc_amount, r.price, r.condition_id, r.block_number, r.traded_at,
       m.end_time AS market_resolution
FROM r LEFT JOIN markets m ON m.condition_id = r.condition_id WHERE rn = 1
