-- Watched wallets: stored scores beside statistics, factors and verdict from their newest 200 trades
WITH listed AS (SELECT DISTINCT lower(trim(address)) AS address FROM watchlist),
stored AS (SELECT w.* FROM wallets w JOIN listed l ON l.address = w.address),
recent AS (
  SELECT * FROM (SELECT t.*, row_number() OVER (PARTITION BY t.maker ORDER BY traded_at DESC NULLS FIRST, tx_hash, log_index) AS pos
                 FROM trades t JOIN stored s ON t.maker = s.address) x WHERE pos <= 200
), s AS (
  SELECT maker, count(*) AS trade_count, count(DISTINCT condition_id) AS unique_markets,
         coalesce(max(usdc_amount), 0.0) AS max_trade_usdc, coalesce(sum(usdc_amount), 0.0) AS total_usdc,
         min(traded_at) AS first_trade_at,
         list({'tx_hash': tx_hash, 'condition_id': condition_id, 'usdc_amount': usdc_amount,
               'price': CASE WHEN price IS NULL OR price = 0 THEN NULL ELSE floor(price * 10000 + 0.5) / 10000 END,
               'traded_at': traded_at} ORDER BY pos) AS ledger
  FROM recent GROUP BY maker
), f AS (
  SELECT w.address, s.trade_count, s.unique_markets, s.max_trade_usdc, s.ledger,
         5e-2 AS timing_factor,
         CASE WHEN c >= 0.95 THEN 1e0 WHEN c >= 0.8 THEN 8e-1 WHEN c >= 0.5 THEN 4e-1 ELSE 5e-2 END AS concentration_factor,
         CASE WHEN s.max_trade_usdc >= 20000 THEN 1e0 WHEN s.max_trade_usdc >= 5000 THEN 7e-1
              WHEN s.max_trade_usdc >= 1000 THEN 3e-1 ELSE 5e-2 END AS size_factor,
         CASE WHEN age_days IS NULL THEN 4e-1 WHEN age_days <= 1 THEN 1e0 WHEN age_days <= 7 THEN 75e-2
              WHEN age_days <= 30 THEN 35e-2 ELSE 5e-2 END AS age_factor,
         CASE WHEN s.unique_markets = 1 THEN 1e0 WHEN s.unique_markets <= 3 THEN 7e-1
              WHEN s.unique_markets <= 10 THEN 3e-1 ELSE 5e-2 END AS market_factor
  FROM stored w
  JOIN (SELECT *, CASE WHEN total_usdc > 0 THEN max_trade_usdc / total_usdc ELSE 0e0 END AS c FROM s) s ON s.maker = w.address
  CROSS JOIN LATERAL (SELECT CAST(floor((epoch_us(s.first_trade_at) - epoch_us(w.first_deposit_at)) / 86400000000.0) AS BIGINT) AS age_days) a
), g AS (
  SELECT *, floor(6e-1 * (3e-1 * timing_factor + 25e-2 * concentration_factor + 2e-1 * size_factor + 15e-2 * age_factor
                          + 1e-1 * market_factor) * 10000 + 0.5) / 10000 AS recomputed
  FROM f
), v AS (
  SELECT *, recomputed < 0.3 AS is_low,
         list_filter([CASE WHEN timing_factor >= 0.8 THEN 'timing' END,
                      CASE WHEN concentration_factor >= 0.8 THEN 'concentration' END,
                      CASE WHEN age_factor >= 0.8 THEN 'new_wallet' END,
                      CASE WHEN unique_markets = 1 THEN 'single_market' END,
                      CASE WHEN max_trade_usdc > 5000 THEN 'large_trade' END], lambda x: x IS NOT NULL) AS all_reasons
  FROM g
)
SELECT w.address, w.insider_score, w.anomaly_score, w.global_score, w.flagged, w.first_deposit_at, w.scored_at,
       coalesce(v.trade_count, 0) AS trade_count, coalesce(v.unique_markets, 0) AS unique_markets,
       coalesce(v.max_trade_usdc, 0e0) AS max_trade_usdc,
       CASE WHEN v.address IS NOT NULL THEN {'timing': v.timing_factor, 'concentration': v.concentration_factor,
            'size': v.size_factor, 'age': v.age_factor, 'markets': v.market_factor} END AS breakdown,
       v.recomputed AS recomputed_global_score,
       CASE WHEN v.address IS NULL THEN NULL WHEN v.is_low THEN 'low' WHEN len(v.all_reasons) = 0 THEN 'generic'
            WHEN v.recomputed >= 0.8 THEN 'high' ELSE 'explained' END AS verdict_class,
       CASE WHEN v.address IS NULL OR v.is_low THEN CAST([] AS VARCHAR[]) ELSE v.all_reasons END AS reasons,
       coalesce(v.ledger, []) AS ledger
FROM stored w LEFT JOIN v ON v.address = w.address
