-- The historical, live and system dashboard feeds: newest 100 lines each
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY block_number = 0 ORDER BY traded_at DESC NULLS FIRST, tx_hash, log_index) AS pos
  FROM trades WHERE block_number >= 0
), lines AS (
  SELECT CASE WHEN block_number = 0 THEN 'historical_trade' ELSE 'live_trade' END AS type,
         CASE WHEN block_number = 0 THEN 'Indexed: ' || substr(maker, 1, 6) || '...' || right(maker, 4) || ' bought ' || CASE WHEN usdc_amount IS NULL THEN '—' WHEN usdc_amount >= 1000000 THEN '$' || (CASE WHEN usdc_amount / 1e6 * 4 = floor(usdc_amount / 1e6 * 4) AND CAST(floor(usdc_amount / 1e6 * 4) AS BIGINT) % 2 = 1 THEN CAST(CAST(ceil(usdc_amount / 1e6 * 10) AS BIGINT) // 10 AS VARCHAR) || '.' || CAST(CAST(ceil(usdc_amount / 1e6 * 10) AS BIGINT) % 10 AS VARCHAR) ELSE printf('%.1f', usdc_amount / 1e6) END) || 'M' WHEN usdc_amount >= 1000 THEN '$' || (CASE WHEN usdc_amount / 1e3 * 4 = floor(usdc_amount / 1e3 * 4) AND CAST(floor(usdc_amount / 1e3 * 4) AS BIGINT) % 2 = 1 THEN CAST(CAST(ceil(usdc_amount / 1e3 * 10) AS BIGINT) // 10 AS VARCHAR) || '.' || CAST(CAST(ceil(usdc_amount / 1e3 * 10) AS BIGINT) % 10 AS VARCHAR) ELSE printf('%.1f', usdc_amount / 1e3) END) || 'K' ELSE '$' || (CASE WHEN usdc_amount * 2 = floor(usdc_amount * 2) AND CAST(floor(usdc_amount * 2) AS BIGINT) % 2 = 1 THEN CAST(CAST(ceil(usdc_amount) AS BIGINT) AS VARCHAR) ELSE printf('%.0f', usdc_amount) END) END
              ELSE 'Live: ' || substr(maker, 1, 6) || '...' || right(maker, 4) || ' traded ' || CASE WHEN usdc_amount IS NULL THEN '—' WHEN usdc_amount >= 1000000 THEN '$' || (CASE WHEN usdc_amount / 1e6 * 4 = floor(usdc_amount / 1e6 * 4) AND CAST(floor(usdc_amount / 1e6 * 4) AS BIGINT) % 2 = 1 THEN CAST(CAST(ceil(usdc_amount / 1e6 * 10) AS BIGINT) // 10 AS VARCHAR) || '.' || CAST(CAST(ceil(usdc_amount / 1e6 * 10) AS BIGINT) % 10 AS VARCHAR) ELSE printf('%.1f', usdc_amount / 1e6) END) || 'M' WHEN usdc_amount >= 1000 THEN '$' || (CASE WHEN usdc_amount / 1e3 * 4 = floor(usdc_amount / 1e3 * 4) AND CAST(floor(usdc_amount / 1e3 * 4) AS BIGINT) % 2 = 1 THEN CAST(CAST(ceil(usdc_amount / 1e3 * 10) AS BIGINT) // 10 AS VARCHAR) || '.' || CAST(CAST(ceil(usdc_amount / 1e3 * 10) AS BIGINT) % 10 AS VARCHAR) ELSE printf('%.1f', usdc_amount / 1e3) END) || 'K' ELSE '$' || (CASE WHEN usdc_amount * 2 = floor(usdc_amount * 2) AND CAST(floor(usdc_amount * 2) AS BIGINT) % 2 = 1 THEN CAST(CAST(ceil(usdc_amount) AS BIGINT) AS VARCHAR) ELSE printf('%.0f', usdc_amount) END) END END AS text,
         traded_at AS "at"
  FROM r WHERE pos <= 50
  UNION ALL
  SELECT type, message AS text, "timestamp" AS "at" FROM alerts
), routed AS (
  SELECT *, CASE WHEN type = 'historical_trade' THEN 'historical' WHEN type IN ('live_trade', 'new_trades') THEN 'live'
                 ELSE 'system' END AS feed
  FROM lines
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY "at" DESC NULLS LAST, text ASC NULLS FIRST, type ASC NULLS FIRST) AS position FROM routed
)
SELECT feed, CAST(position AS INTEGER) AS position, type, text, "at" FROM ranked WHERE position <= 100
