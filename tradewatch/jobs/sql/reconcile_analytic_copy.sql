-- Keys on which the stored trades and the merged analytic copy disagree
WITH merged AS (
SELECT tx_hash, maker, taker, condition_id, usdc_amount, price, block_number, traded_at, inserted_at
FROM (SELECT *, row_number() OVER (PARTITION BY traded_at, tx_hash, maker
                                   ORDER BY inserted_at DESC, usdc_amount DESC, price DESC, taker, condition_id,
                                            block_number) AS rn
      FROM trade_versions) x
WHERE rn = 1
), stored AS (
  SELECT traded_at, tx_hash, maker, count(*) AS n, sum(usdc_amount) AS usdc, min(condition_id) AS market
  FROM trades GROUP BY ALL
), both_sides AS (
  SELECT coalesce(s.traded_at, c.traded_at) AS traded_at, coalesce(s.tx_hash, c.tx_hash) AS tx_hash,
         coalesce(s.maker, c.maker) AS maker,
         CASE WHEN c.tx_hash IS NULL THEN 'missing' WHEN s.tx_hash IS NULL THEN 'orphan' WHEN s.n > 1 THEN 'collapsed'
              WHEN s.usdc IS DISTINCT FROM c.usdc_amount OR s.market IS DISTINCT FROM c.condition_id THEN 'changed' END AS status,
         coalesce(s.n, 0) AS stored_fills, s.usdc AS stored_usdc, c.usdc_amount AS copy_usdc
  FROM stored s FULL JOIN merged c ON s.traded_at IS NOT DISTINCT FROM c.traded_at AND s.tx_hash = c.tx_hash
       AND s.maker IS NOT DISTINCT FROM c.maker
)
SELECT * FROM both_sides WHERE status IS NOT NULL
