WITH gaps AS (
  SELECT *, traded_at - lag(traded_at) OVER w AS pause FROM trades
  WHERE maker IS NOT NULL AND traded_at IS NOT NULL WINDOW w AS (PARTITION BY maker ORDER BY traded_at)),
numbered AS (
  SELECT *, count(*) FILTER (pause IS NULL OR pause >= INTERVAL 30 MINUTE)
            OVER (PARTITION BY maker ORDER BY traded_at RANGE UNBOUNDED PRECEDING) AS burst
  FROM gaps)
SELECT maker, min(traded_at) AS started_at, max(traded_at) AS ended_at, count(*) AS trade_count,
       count(DISTINCT condition_id) AS markets, coalesce(sum(usdc_amount), 0) AS total_usdc
FROM numbered GROUP BY maker, burst
