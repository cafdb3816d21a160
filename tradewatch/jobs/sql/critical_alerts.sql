-- One critical alert per flagged wallet with a global score of at least 0.85
WITH s AS (
  SELECT maker, count(*) AS trade_count, count(DISTINCT condition_id) AS unique_markets,
         coalesce(max(usdc_amount), 0.0) AS max_trade_usdc, coalesce(sum(usdc_amount), 0.0) AS total_usdc,
         min(traded_at) AS first_trade_at
  FROM trades WHERE maker IS NOT NULL GROUP BY maker
), f AS (
  SELECT w.address, s.unique_markets, s.max_trade_usdc,
         5e-1 AS timing_factor,
         CASE WHEN c >= 0.95 THEN 1e0 WHEN c >= 0.8 THEN 8e-1 WHEN c >= 0.5 THEN 4e-1 ELSE 5e-2 END AS concentration_factor,
         CASE WHEN s.max_trade_usdc >= 20000 THEN 1e0 WHEN s.max_trade_usdc >= 5000 THEN 7e-1
              WHEN s.max_trade_usdc >= 1000 THEN 3e-1 ELSE 5e-2 END AS size_factor,
         age_days,
         CASE WHEN age_days IS NULL THEN 4e-1 WHEN age_days <= 1 THEN 1e0 WHEN age_days <= 7 THEN 75e-2
              WHEN age_days <= 30 THEN 35e-2 ELSE 5e-2 END AS age_factor,
         CASE WHEN s.unique_markets = 1 THEN 1e0 WHEN s.unique_markets <= 3 THEN 7e-1
              WHEN s.unique_markets <= 10 THEN 3e-1 ELSE 5e-2 END AS market_factor,
         coalesce(w.anomaly_score, 0e0) AS anomaly_score
  FROM wallets w JOIN (
    SELECT *, CASE WHEN total_usdc > 0 THEN max_trade_usdc / total_usdc ELSE 0e0 END AS c FROM s) s
    ON s.maker = w.address
  CROSS JOIN LATERAL (SELECT CAST(floor((epoch_us(s.first_trade_at) - epoch_us(w.first_deposit_at)) / 86400000000.0) AS BIGINT) AS age_days) a
), r AS (
  SELECT *, 3e-1 * timing_factor + 25e-2 * concentration_factor + 2e-1 * size_factor + 15e-2 * age_factor
            + 1e-1 * market_factor AS rule FROM f
), g AS (
  SELECT *, floor(rule * 10000 + 0.5) / 10000 AS insider_score,
         floor((6e-1 * rule + 4e-1 * anomaly_score) * 10000 + 0.5) / 10000 AS global_score FROM r
), v AS (
  SELECT *, global_score >= 0.5 AS flagged,
         global_score < 0.3 AND anomaly_score < 0.6 AS is_low,
         list_filter([CASE WHEN timing_factor >= 0.8 THEN 'timing' END,
                      CASE WHEN concentration_factor >= 0.8 THEN 'concentration' END,
                      CASE WHEN age_factor >= 0.8 THEN 'new_wallet' END,
                      CASE WHEN unique_markets = 1 THEN 'single_market' END,
                      CASE WHEN max_trade_usdc > 5000 THEN 'large_trade' END,
                      CASE WHEN anomaly_score >= 0.85 THEN 'ml_extreme' END], lambda x: x IS NOT NULL) AS all_reasons
  FROM g
), e AS (
  SELECT *, CASE WHEN is_low THEN CAST([] AS VARCHAR[]) ELSE all_reasons END AS reasons,
         CASE WHEN is_low THEN 'low' WHEN len(all_reasons) = 0 THEN 'generic'
              WHEN global_score >= 0.8 OR anomaly_score >= 0.9 THEN 'high' ELSE 'explained' END AS verdict_class
  FROM v
)
SELECT address AS wallet, 'critical' AS type, substr(address, 1, 10) AS short_address,
       printf('%.1f', global_score * 100) AS score_pct,
       'Critical: wallet ' || substr(address, 1, 10) || ' scored ' || printf('%.1f', global_score * 100) || '%' AS message,
       TIMESTAMPTZ '2026-06-01 00:00:00+00' AS "timestamp",
       MAP {'wallet': address, 'score': printf('%.4f', global_score)} AS data
FROM e WHERE flagged AND global_score >= 0.85
