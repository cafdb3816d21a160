-- The seven model features with the most-traded market's share of rows as concentration
WITH s AS (
  SELECT maker, count(*) AS trade_count, count(DISTINCT condition_id) AS unique_markets,
         coalesce(max(usdc_amount), 0.0) AS max_trade, coalesce(sum(usdc_amount), 0.0) AS total_volume,
         count(usdc_amount) AS n_amounts
  FROM trades WHERE maker IS NOT NULL GROUP BY maker
), m AS (
  SELECT maker, condition_id, count(*) AS n FROM trades WHERE maker IS NOT NULL GROUP BY maker, condition_id
), top AS (
  SELECT maker, max(CASE WHEN condition_id IS NOT NULL THEN n END) AS top_n, sum(n) AS total_rows
  FROM m GROUP BY maker
)
SELECT s.maker, s.trade_count, s.unique_markets, s.max_trade, s.total_volume,
       CASE WHEN n_amounts > 0 THEN total_volume / n_amounts ELSE 0.0 END AS avg_trade,
       CASE WHEN top.top_n IS NULL THEN 0.0 ELSE top.top_n / top.total_rows END AS concentration,
       CAST(coalesce(greatest(trunc((epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(w.first_deposit_at))
                                   / 86400000000.0), 0), 0) AS BIGINT) AS wallet_age_days
FROM s JOIN top ON top.maker = s.maker LEFT JOIN wallets w ON w.address = s.maker
