WITH rec AS (
  SELECT e.page_id, CAST(t.i AS INTEGER) AS position,
         e.l[t.i + 1].id AS id, e.l[t.i + 1].maker.id AS maker_id, e.l[t.i + 1].taker.id AS taker_id,
         e.l[t.i + 1].market.id AS market_id, e.l[t.i + 1].size AS size, e.l[t.i + 1].price AS price,
         e.l[t.i + 1]."timestamp" AS ts_text
  FROM (SELECT page_id, data.enrichedOrderFilleds AS l FROM history_pages
        WHERE data.enrichedOrderFilleds IS NOT NULL) e, range(len(e.l)) t(i)
), parsed AS (
  SELECT *,
    TRY_CAST(NULLIF(regexp_extract(coalesce(price, ''), '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS p,
    TRY_CAST(NULLIF(regexp_extract(coalesce(size, ''), '^\s*([+-]?\d+)\s*$', 1), '') AS DOUBLE) AS s,
    TRY_CAST(NULLIF(regexp_extract(coalesce(ts_text, ''), '^\s*([+-]?\d+)\s*$', 1), '') AS BIGINT) AS secs
  FROM rec
), checked AS (
  SELECT *,
    p IS NOT NULL AND isfinite(p) AS price_ok,
    s IS NOT NULL AND isfinite(s) AS size_ok,
    secs IS NOT NULL AND secs BETWEEN -62135596800 AND 253402300799 AS ts_ok,
    (s / 1e6) * p AS usdc
  FROM parsed
), classified AS (
  SELECT *,
    CASE WHEN NOT price_ok THEN 'bad_price'
         WHEN NOT size_ok THEN 'bad_size'
         WHEN usdc < 50 THEN 'small'
         WHEN maker_id IS NULL THEN 'missing_maker'
         WHEN taker_id IS NULL THEN 'missing_taker'
         WHEN NOT ts_ok THEN 'bad_timestamp'
         WHEN id IS NULL THEN 'missing_id'
         ELSE 'accepted' END AS status,
    price_ok AND size_ok AND maker_id IS NOT NULL AND taker_id IS NOT NULL AND ts_ok AND id IS NOT NULL AS valid
  FROM checked
), trades_out AS (
  SELECT page_id, position, split_part(id, '_', 1) AS tx_hash,
         CASE WHEN strpos(id, '_') = 0 THEN '0' ELSE split_part(substr(id, strpos(id, '_') + 1), '_', 1) END AS log_index,
         lower(maker_id) AS maker, lower(taker_id) AS taker, '0' AS condition_id, '0' AS asset_id,
         usdc AS usdc_amount, p AS price, CAST(0 AS BIGINT) AS block_number, to_timestamp(secs) AS traded_at,
         market_id, status, valid
  FROM classified
)
SELECT hp.page_id,
       CAST(coalesce(len(hp.data.enrichedOrderFilleds), 0) AS BIGINT) AS records,
       CAST(coalesce(c.accepted, 0) AS BIGINT) AS accepted,
       CAST(coalesce(c.dropped_small, 0) AS BIGINT) AS dropped_small,
       CAST(coalesce(c.rejected, 0) AS BIGINT) AS rejected,
       hp.data IS NULL AS has_error
FROM history_pages hp LEFT JOIN (
  SELECT page_id, count(*) FILTER (WHERE status = 'accepted') AS accepted,
         count(*) FILTER (WHERE status = 'small') AS dropped_small,
         count(*) FILTER (WHERE status NOT IN ('accepted', 'small')) AS rejected
  FROM classified GROUP BY page_id) c ON hp.page_id = c.page_id
