WITH met AS (
  SELECT least(a.maker, b.maker) AS wallet_a, greatest(a.maker, b.maker) AS wallet_b, a.condition_id,
         least(a.traded_at, b.traded_at) AS met_at
  FROM trades a JOIN trades b ON a.condition_id = b.condition_id AND a.maker < b.maker
   AND b.traded_at BETWEEN a.traded_at - INTERVAL 60 SECOND AND a.traded_at + INTERVAL 60 SECOND
  WHERE a.condition_id <> '0')
SELECT wallet_a, wallet_b, count(DISTINCT condition_id) AS markets, count(*) AS meetings, min(met_at) AS first_met_at
FROM met GROUP BY ALL
