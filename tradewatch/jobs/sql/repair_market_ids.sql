-- All trades; an unknown market comes from the outcome token (live) or the landed records (history)
WITH records AS (
  SELECT r.id, r.market.id AS market_id
  FROM (SELECT unnest(data.enrichedOrderFilleds) AS r FROM history_pages) x
), named AS (
  SELECT split_part(id, '_', 1) AS tx_hash, CASE WHEN contains(id, '_') THEN split_part(id, '_', 2) ELSE '0' END AS log_index,
         min(market_id) AS market_id
  FROM records WHERE market_id <> '0' AND id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT market_id) = 1
)
SELECT t.tx_hash, t.log_index, t.maker, t.taker,
       CASE WHEN coalesce(t.condition_id, '0') <> '0' THEN t.condition_id
            WHEN t.block_number > 0 THEN coalesce(o.condition_id, t.condition_id)
            WHEN t.block_number = 0 THEN coalesce(n.market_id, t.condition_id)
            ELSE t.condition_id END AS condition_id,
       t.asset_id, t.usdc_amount, t.price, t.block_number, t.traded_at
FROM trades t LEFT JOIN outcome_tokens o ON o.asset_id = t.asset_id
LEFT JOIN named n ON n.tx_hash = t.tx_hash AND n.log_index = t.log_index
