-- The analytic copy merged to the newest version per (traded_at, tx_hash, maker)
SELECT tx_hash, maker, taker, condition_id, usdc_amount, price, block_number, traded_at, inserted_at
FROM (SELECT *, row_number() OVER (PARTITION BY traded_at, tx_hash, maker
                                   ORDER BY inserted_at DESC, usdc_amount DESC, price DESC, taker, condition_id,
                                            block_number) AS rn
      FROM trade_versions) x
WHERE rn = 1
