-- History trades a resumed, page-capped backfill appends to the store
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
         market_id, status, valid, ts_ok, secs
  FROM classified
)
, cur AS (SELECT coalesce(max(traded_at), TIMESTAMPTZ '2026-05-25 00:00:00+00') AS c FROM trades WHERE block_number = 0)
, kept AS (SELECT t.* FROM trades_out t, cur WHERE t.ts_ok AND to_timestamp(t.secs) > cur.c AND t.status = 'accepted')
, pages AS (
  SELECT page_id, data IS NULL AS err, coalesce(len(data.enrichedOrderFilleds), 0) AS n FROM history_pages
), endp AS (SELECT min(page_id) AS e FROM pages WHERE NOT err AND n = 0),
visited AS (SELECT p.page_id FROM pages p, endp WHERE NOT p.err AND (endp.e IS NULL OR p.page_id < endp.e)),
counts AS (SELECT v.page_id, count(k.page_id) AS k FROM visited v LEFT JOIN kept k ON k.page_id = v.page_id GROUP BY v.page_id),
run AS (SELECT page_id, coalesce(sum(k) OVER (ORDER BY page_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
        FROM counts),
taken AS (SELECT page_id FROM run WHERE before < 50000)
, incoming AS (SELECT k.* FROM kept k JOIN taken t ON t.page_id = k.page_id),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY page_id, position) AS rn
                          FROM incoming) x WHERE rn = 1)
SELECT tx_hash, log_index, maker, taker, condition_id, asset_id, usdc_amount, price, block_number, traded_at FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM trades s WHERE s.tx_hash = f.tx_hash AND s.log_index = f.log_index)
