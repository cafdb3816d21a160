-- The seven model features of every maker, age measured to 2026-06-01 UTC
WITH s AS (
  SELECT maker, count(*) AS trade_count, count(DISTINCT condition_id) AS unique_markets,
         coalesce(max(usdc_amount), 0.0) AS max_trade, coalesce(sum(usdc_amount), 0.0) AS total_volume,
         count(usdc_amount) AS n_amounts
  FROM trades WHERE maker IS NOT NULL GROUP BY maker
)
SELECT s.maker, s.trade_count, s.unique_markets, s.max_trade, s.total_volume,
       CASE WHEN n_amounts > 0 THEN total_volume / n_amounts ELSE 0.0 END AS avg_trade,
       CASE WHEN total_volume > 0 THEN max_trade / total_volume ELSE 0.0 END AS concentration,
       CAST(coalesce(greatest(trunc((epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(w.first_deposit_at))
                                   / 86400000000.0), 0), 0) AS BIGINT) AS wallet_age_days
FROM s LEFT JOIN wallets w ON w.address = s.maker
