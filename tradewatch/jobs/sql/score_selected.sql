-- Rules-only scores of the watched wallets, as the single-wallet lookup computes them
WITH listed AS (
  SELECT DISTINCT lower(trim(l.address)) AS address FROM watchlist l
), known AS (
  SELECT l.address, w.first_deposit_at FROM listed l JOIN wallets w ON w.address = l.address
), s AS (
  SELECT t.maker, count(*) AS trade_count, count(DISTINCT condition_id) AS unique_markets,
         coalesce(max(usdc_amount), 0.0) AS max_trade_usdc, coalesce(sum(usdc_amount), 0.0) AS total_usdc,
         min(traded_at) AS first_trade_at
  FROM trades t JOIN known k ON t.maker = k.address GROUP BY t.maker
), f AS (
  SELECT k.address, s.trade_count, s.unique_markets, s.max_trade_usdc,
         5e-2 AS timing_factor,
         CASE WHEN c >= 0.95 THEN 1e0 WHEN c >= 0.8 THEN 8e-1 WHEN c >= 0.5 THEN 4e-1 ELSE 5e-2 END AS concentration_factor,
         CASE WHEN s.max_trade_usdc >= 20000 THEN 1e0 WHEN s.max_trade_usdc >= 5000 THEN 7e-1
              WHEN s.max_trade_usdc >= 1000 THEN 3e-1 ELSE 5e-2 END AS size_factor,
         CASE WHEN age_days IS NULL THEN 4e-1 WHEN age_days <= 1 THEN 1e0 WHEN age_days <= 7 THEN 75e-2
              WHEN age_days <= 30 THEN 35e-2 ELSE 5e-2 END AS age_factor,
         CASE WHEN s.unique_markets = 1 THEN 1e0 WHEN s.unique_markets <= 3 THEN 7e-1
              WHEN s.unique_markets <= 10 THEN 3e-1 ELSE 5e-2 END AS market_factor
  FROM known k
  JOIN (SELECT *, CASE WHEN total_usdc > 0 THEN max_trade_usdc / total_usdc ELSE 0e0 END AS c FROM s) s ON s.maker = k.address
  CROSS JOIN LATERAL (SELECT CAST(floor((epoch_us(s.first_trade_at) - epoch_us(k.first_deposit_at)) / 86400000000.0) AS BIGINT) AS age_days) a
), r AS (
  SELECT *, 3e-1 * timing_factor + 25e-2 * concentration_factor + 2e-1 * size_factor + 15e-2 * age_factor
            + 1e-1 * market_factor AS rule FROM f
), g AS (
  SELECT *, floor(rule * 10000 + 0.5) / 10000 AS insider_score, floor(6e-1 * rule * 10000 + 0.5) / 10000 AS global_score
  FROM r
), v AS (
  SELECT *, global_score < 0.3 AS is_low,
         list_filter([CASE WHEN timing_factor >= 0.8 THEN 'timing' END,
                      CASE WHEN concentration_factor >= 0.8 THEN 'concentration' END,
                      CASE WHEN age_factor >= 0.8 THEN 'new_wallet' END,
                      CASE WHEN unique_markets = 1 THEN 'single_market' END,
                      CASE WHEN max_trade_usdc > 5000 THEN 'large_trade' END], lambda x: x IS NOT NULL) AS all_reasons
  FROM g
), scored AS (
  SELECT k.address, coalesce(v.trade_count, 0) AS trade_count,
         coalesce(v.timing_factor, 0e0) AS timing_factor, coalesce(v.concentration_factor, 0e0) AS concentration_factor,
         coalesce(v.size_factor, 0e0) AS size_factor, coalesce(v.age_factor, 0e0) AS age_factor,
         coalesce(v.market_factor, 0e0) AS market_factor, coalesce(v.insider_score, 0e0) AS insider_score,
         0e0 AS anomaly_score, coalesce(v.global_score, 0e0) AS global_score,
         coalesce(v.global_score >= 0.5, false) AS flagged,
         CASE WHEN v.address IS NULL THEN NULL WHEN v.is_low THEN 'low' WHEN len(v.all_reasons) = 0 THEN 'generic'
              WHEN v.global_score >= 0.8 THEN 'high' ELSE 'explained' END AS verdict_class,
         CASE WHEN v.address IS NULL OR v.is_low THEN CAST([] AS VARCHAR[]) ELSE v.all_reasons END AS reasons
  FROM known k LEFT JOIN v ON v.address = k.address
)
SELECT address, trade_count, timing_factor, concentration_factor, size_factor, age_factor, market_factor, insider_score,
       anomaly_score, global_score, flagged, verdict_class, reasons FROM scored
