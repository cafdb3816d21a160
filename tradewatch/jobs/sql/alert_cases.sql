WITH c AS (
  SELECT DISTINCT lower(trim(data['wallet'])) AS wallet, message, "timestamp", list_sort(map_entries(data)) AS entries,
         try_cast(data['score'] AS DOUBLE) AS score
  FROM alerts WHERE type = 'critical' AND data['wallet'] IS NOT NULL),
g AS (
  SELECT wallet, min("timestamp") AS first_alert_at, max("timestamp") AS last_alert_at, count(*) AS alert_count, max(score) AS peak_score
  FROM c GROUP BY wallet)
SELECT g.*, w.global_score AS current_score, count(t.tx_hash) AS trades_since, coalesce(sum(t.usdc_amount), 0) AS usdc_since
FROM g LEFT JOIN wallets w ON w.address = g.wallet LEFT JOIN trades t ON t.maker = g.wallet AND t.traded_at > g.first_alert_at
GROUP BY ALL
