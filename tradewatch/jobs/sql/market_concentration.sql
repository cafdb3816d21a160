-- Top market's share of each maker's volume and of its rows
WITH m AS (
  SELECT maker, condition_id, count(*) AS n, coalesce(sum(usdc_amount), 0.0) AS v
  FROM trades WHERE maker IS NOT NULL GROUP BY maker, condition_id
), w AS (
  SELECT maker, sum(n) AS total_rows, sum(v) AS volume,
         max(CASE WHEN condition_id IS NOT NULL THEN v END) AS top_v,
         max(CASE WHEN condition_id IS NOT NULL THEN n END) AS top_n
  FROM m GROUP BY maker
)
SELECT maker, CASE WHEN volume > 0 THEN coalesce(top_v, 0.0) / volume ELSE 0.0 END AS volume_share,
       CASE WHEN top_n IS NULL THEN 0.0 ELSE top_n / total_rows END AS count_share
FROM w
