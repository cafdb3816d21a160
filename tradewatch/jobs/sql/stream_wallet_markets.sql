SELECT maker, condition_id, count(*) AS trade_count, sum(usdc_amount) AS total_usdc, max(usdc_amount) AS max_trade_usdc,
       min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at
FROM trades WHERE maker IS NOT NULL GROUP BY maker, condition_id
