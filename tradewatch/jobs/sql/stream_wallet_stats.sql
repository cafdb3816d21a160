-- Per-maker trading statistics over every stored row
SELECT maker, count(*) AS trade_count, count(DISTINCT condition_id) AS unique_markets,
       coalesce(max(usdc_amount), 0.0) AS max_trade_usdc, coalesce(sum(usdc_amount), 0.0) AS total_usdc,
       min(traded_at) AS first_trade_at,
       CASE WHEN coalesce(sum(usdc_amount), 0.0) > 0 THEN coalesce(max(usdc_amount), 0.0) / sum(usdc_amount)
            ELSE 0.0 END AS concentration
FROM trades WHERE maker IS NOT NULL GROUP BY maker
