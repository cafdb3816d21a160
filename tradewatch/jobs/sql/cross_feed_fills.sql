-- Fills stored by both feeds under keys that differ in case, prefix and position
WITH n AS (SELECT regexp_replace(lower(tx_hash), '^0x', '') AS hash, * FROM trades)
SELECT l.hash, l.maker, l.traded_at, l.log_index AS live_log_index, h.log_index AS history_log_index,
       l.usdc_amount AS live_usdc, h.usdc_amount AS history_usdc
FROM n l JOIN n h ON l.hash = h.hash AND l.maker = h.maker AND l.traded_at = h.traded_at
WHERE l.block_number > 0 AND h.block_number = 0
