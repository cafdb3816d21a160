WITH t AS (
  SELECT CAST(traded_at AS DATE) AS day, CASE WHEN block_number = 0 THEN 'historical' WHEN block_number > 0 THEN 'live' END AS feed,
         condition_id, maker, usdc_amount FROM trades)
SELECT grouping(day) = 0 AS by_day, grouping(feed) = 0 AS by_feed, grouping(condition_id) = 0 AS by_market, day, feed, condition_id,
       count(*) AS trade_count, count(DISTINCT maker) AS wallets, coalesce(sum(usdc_amount), 0) AS total_usdc
FROM t GROUP BY CUBE (day, feed, condition_id)
