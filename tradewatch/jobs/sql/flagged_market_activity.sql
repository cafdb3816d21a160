-- Per market: volume, the flagged wallets' part, and that part in the last 48 hours before the end
WITH t AS (
  SELECT t.*, m.question, m.end_time, coalesce(w.global_score, 0) >= 0.5 AND w.address IS NOT NULL AS hit,
         coalesce(epoch_us(m.end_time) - epoch_us(t.traded_at) BETWEEN 0 AND 172799999999, false) AS late
  FROM trades t LEFT JOIN markets m USING (condition_id) LEFT JOIN wallets w ON w.address = t.maker
  WHERE t.condition_id <> '0'
)
SELECT condition_id, any_value(question) AS question, any_value(end_time) AS end_time, count(*) AS trade_count,
       coalesce(sum(usdc_amount), 0.0) AS total_usdc,
       count(DISTINCT maker) FILTER (hit) AS flagged_wallets,
       coalesce(sum(usdc_amount) FILTER (hit), 0.0) AS flagged_usdc,
       CASE WHEN sum(usdc_amount) > 0 THEN coalesce(sum(usdc_amount) FILTER (hit), 0.0) / sum(usdc_amount)
            ELSE 0.0 END AS flagged_share,
       coalesce(sum(usdc_amount) FILTER (hit AND late), 0.0) AS late_flagged_usdc
FROM t GROUP BY condition_id
