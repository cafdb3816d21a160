-- Wallets with a stored anomaly score of at least 0.85 that trade, ranked
WITH s AS (
  SELECT maker, count(*) AS trade_count, count(DISTINCT condition_id) AS unique_markets,
         coalesce(max(usdc_amount), 0.0) AS max_trade, coalesce(sum(usdc_amount), 0.0) AS total_volume
  FROM trades WHERE maker IS NOT NULL GROUP BY maker
), f AS (
  SELECT s.*, CAST(coalesce(greatest(trunc((epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(w.first_deposit_at))
                                           / 86400000000.0), 0), 0) AS BIGINT) AS wallet_age_days
  FROM s LEFT JOIN wallets w ON w.address = s.maker
)
SELECT w.address, CAST(row_number() OVER (ORDER BY w.anomaly_score DESC, w.address) AS INTEGER) AS rank,
       w.anomaly_score, f.trade_count, f.unique_markets, floor(f.max_trade * 100 + 0.5) / 100 AS max_trade_usdc,
       floor(f.total_volume * 100 + 0.5) / 100 AS total_volume, f.wallet_age_days
FROM wallets w JOIN f ON f.maker = w.address WHERE w.anomaly_score >= 0.85
