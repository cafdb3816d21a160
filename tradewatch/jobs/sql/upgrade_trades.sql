SELECT * FROM trades
UNION ALL
SELECT o.tx_hash, CAST(o.log_index AS VARCHAR), o.maker, o.taker, o.condition_id, o.asset_id, o.usdc_amount, o.price,
       o.block_number, o.traded_at
FROM old_trades o
WHERE NOT EXISTS (SELECT 1 FROM trades t WHERE t.tx_hash = o.tx_hash AND t.log_index = CAST(o.log_index AS VARCHAR))
