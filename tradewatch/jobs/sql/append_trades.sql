-- Rows an idempotent append of all landed history and live fills adds to the store
WITH fill_logs AS (
  SELECT l.* FROM chain_logs l
  WHERE lower(l.address) = '0x5e11e7c0a57ab1e5ca1ef00d0b5e55edfa11ed01' AND coalesce(lower(l.topics[1]) = '0xdce31ca20daef11582fa009ba77219e96ebea066d811bd7125a881425910bf4d', false)
), log_checked AS (
  SELECT f.*,
    CASE WHEN len(topics) < 4
              OR NOT coalesce(regexp_matches(topics[2], '^0x[0-9a-fA-F]{64}$'), false)
              OR NOT coalesce(regexp_matches(topics[3], '^0x[0-9a-fA-F]{64}$'), false)
              OR NOT coalesce(regexp_matches(topics[4], '^0x[0-9a-fA-F]{64}$'), false) THEN 'bad_topics'
         WHEN NOT coalesce(regexp_matches(data, '^0x[0-9a-fA-F]{320}$'), false) THEN 'bad_data'
         WHEN NOT (substr(lower(data), 131, 48) = repeat('0', 48) AND substr(lower(data), 179, 1) <= '7'
                   AND substr(lower(data), 195, 48) = repeat('0', 48) AND substr(lower(data), 243, 1) <= '7'
                   AND substr(lower(data), 259, 48) = repeat('0', 48) AND substr(lower(data), 307, 1) <= '7')
              THEN 'amount_overflow' END AS reason
  FROM fill_logs f
), words AS (
  SELECT log_checked.*, lower(substr(data, 3, 64)) AS w0, lower(substr(data, 67, 64)) AS w1,
         lower(substr(data, 131, 64)) AS w2, lower(substr(data, 195, 64)) AS w3, lower(substr(data, 259, 64)) AS w4
  FROM log_checked WHERE reason IS NULL
), decoded AS (
  SELECT block_number, tx_hash, log_index, lower(topics[2]) AS order_hash,
         '0x' || lower(right(topics[3], 40)) AS maker, '0x' || lower(right(topics[4], 40)) AS taker,
         (('0x' || substr(w0, 61, 4))::BIGINT * 1 + ('0x' || substr(w0, 57, 4))::BIGINT * 65536 + ('0x' || substr(w0, 53, 4))::BIGINT * 294967296 + ('0x' || substr(w0, 49, 4))::BIGINT * 976710656 + ('0x' || substr(w0, 45, 4))::BIGINT * 709551616 + ('0x' || substr(w0, 41, 4))::BIGINT * 174706176 + ('0x' || substr(w0, 37, 4))::BIGINT * 543950336 + ('0x' || substr(w0, 33, 4))::BIGINT * 329220096 + ('0x' || substr(w0, 29, 4))::BIGINT * 768211456 + ('0x' || substr(w0, 25, 4))::BIGINT * 505980416 + ('0x' || substr(w0, 21, 4))::BIGINT * 932542976 + ('0x' || substr(w0, 17, 4))::BIGINT * 136475136 + ('0x' || substr(w0, 13, 4))::BIGINT * 34512896 + ('0x' || substr(w0, 9, 4))::BIGINT * 837152256 + ('0x' || substr(w0, 5, 4))::BIGINT * 610249216 + ('0x' || substr(w0, 1, 4))::BIGINT * 292619776) AS maker_asset_id_s0,
         (('0x' || substr(w0, 53, 4))::BIGINT * 4 + ('0x' || substr(w0, 49, 4))::BIGINT * 281474 + ('0x' || substr(w0, 45, 4))::BIGINT * 446744073 + ('0x' || substr(w0, 41, 4))::BIGINT * 819614629 + ('0x' || substr(w0, 37, 4))::BIGINT * 264337593 + ('0x' || substr(w0, 33, 4))::BIGINT * 628530496 + ('0x' || substr(w0, 29, 4))::BIGINT * 374607431 + ('0x' || substr(w0, 25, 4))::BIGINT * 272648361 + ('0x' || substr(w0, 21, 4))::BIGINT * 283019655 + ('0x' || substr(w0, 17, 4))::BIGINT * 976171195 + ('0x' || substr(w0, 13, 4))::BIGINT * 355444464 + ('0x' || substr(w0, 9, 4))::BIGINT * 408394965 + ('0x' || substr(w0, 5, 4))::BIGINT * 572481103 + ('0x' || substr(w0, 1, 4))::BIGINT * 121606201) AS maker_asset_id_s1,
         (('0x' || substr(w0, 45, 4))::BIGINT * 18 + ('0x' || substr(w0, 41, 4))::BIGINT * 1208925 + ('0x' || substr(w0, 37, 4))::BIGINT * 228162514 + ('0x' || substr(w0, 33, 4))::BIGINT * 858534827 + ('0x' || substr(w0, 29, 4))::BIGINT * 938463463 + ('0x' || substr(w0, 25, 4))::BIGINT * 141535718 + ('0x' || substr(w0, 21, 4))::BIGINT * 684832716 + ('0x' || substr(w0, 17, 4))::BIGINT * 196894323 + ('0x' || substr(w0, 13, 4))::BIGINT * 666416102 + ('0x' || substr(w0, 9, 4))::BIGINT * 245683966 + ('0x' || substr(w0, 5, 4))::BIGINT * 144422540 + ('0x' || substr(w0, 1, 4))::BIGINT * 875618958) AS maker_asset_id_s2,
         (('0x' || substr(w0, 37, 4))::BIGINT * 79 + ('0x' || substr(w0, 33, 4))::BIGINT * 5192296 + ('0x' || substr(w0, 29, 4))::BIGINT * 282366920 + ('0x' || substr(w0, 25, 4))::BIGINT * 198530623 + ('0x' || substr(w0, 21, 4))::BIGINT * 902918203 + ('0x' || substr(w0, 17, 4))::BIGINT * 647396689 + ('0x' || substr(w0, 13, 4))::BIGINT * 789423207 + ('0x' || substr(w0, 9, 4))::BIGINT * 639337626 + ('0x' || substr(w0, 5, 4))::BIGINT * 630673637 + ('0x' || substr(w0, 1, 4))::BIGINT * 827483896) AS maker_asset_id_s3,
         (('0x' || substr(w0, 29, 4))::BIGINT * 340 + ('0x' || substr(w0, 25, 4))::BIGINT * 22300745 + ('0x' || substr(w0, 21, 4))::BIGINT * 501637330 + ('0x' || substr(w0, 17, 4))::BIGINT * 304118053 + ('0x' || substr(w0, 13, 4))::BIGINT * 680763835 + ('0x' || substr(w0, 9, 4))::BIGINT * 538742295 + ('0x' || substr(w0, 5, 4))::BIGINT * 15087019 + ('0x' || substr(w0, 1, 4))::BIGINT * 742918515) AS maker_asset_id_s4,
         (('0x' || substr(w0, 21, 4))::BIGINT * 1461 + ('0x' || substr(w0, 17, 4))::BIGINT * 95780971 + ('0x' || substr(w0, 13, 4))::BIGINT * 101735386 + ('0x' || substr(w0, 9, 4))::BIGINT * 330301510 + ('0x' || substr(w0, 5, 4))::BIGINT * 639794667 + ('0x' || substr(w0, 1, 4))::BIGINT * 583297500) AS maker_asset_id_s5,
         (('0x' || substr(w0, 13, 4))::BIGINT * 6277 + ('0x' || substr(w0, 9, 4))::BIGINT * 411376139 + ('0x' || substr(w0, 5, 4))::BIGINT * 946667150 + ('0x' || substr(w0, 1, 4))::BIGINT * 778384329) AS maker_asset_id_s6,
         (('0x' || substr(w0, 5, 4))::BIGINT * 26959 + ('0x' || substr(w0, 1, 4))::BIGINT * 766847064) AS maker_asset_id_s7,
         (('0x' || substr(w0, 1, 4))::BIGINT * 1) AS maker_asset_id_s8,
         maker_asset_id_s0 AS maker_asset_id_v0,
         maker_asset_id_s1 + maker_asset_id_v0 // 1000000000 AS maker_asset_id_v1,
         maker_asset_id_s2 + maker_asset_id_v1 // 1000000000 AS maker_asset_id_v2,
         maker_asset_id_s3 + maker_asset_id_v2 // 1000000000 AS maker_asset_id_v3,
         maker_asset_id_s4 + maker_asset_id_v3 // 1000000000 AS maker_asset_id_v4,
         maker_asset_id_s5 + maker_asset_id_v4 // 1000000000 AS maker_asset_id_v5,
         maker_asset_id_s6 + maker_asset_id_v5 // 1000000000 AS maker_asset_id_v6,
         maker_asset_id_s7 + maker_asset_id_v6 // 1000000000 AS maker_asset_id_v7,
         maker_asset_id_s8 + maker_asset_id_v7 // 1000000000 AS maker_asset_id_v8,
         coalesce(nullif(ltrim(lpad(CAST(maker_asset_id_v8 % 1000000000 AS VARCHAR), 9, '0') || lpad(CAST(maker_asset_id_v7 % 1000000000 AS VARCHAR), 9, '0') || lpad(CAST(maker_asset_id_v6 % 1000000000 AS VARCHAR), 9, '0') || lpad(CAST(maker_asset_id_v5 % 1000000000 AS VARCHAR), 9, '0') || lpad(CAST(maker_asset_id_v4 % 1000000000 AS VARCHAR), 9, '0') || lpad(CAST(maker_asset_id_v3 % 1000000000 AS VARCHAR), 9, '0') || lpad(CAST(maker_asset_id_v2 % 1000000000 AS VARCHAR), 9, '0') || lpad(CAST(maker_asset_id_v1 % 1000000000 AS VARCHAR), 9, '0') || lpad(CAST(maker_asset_id_v0 % 1000000000 AS VARCHAR), 9, '0'), '0'), ''), '0') AS maker_asset_id,
         (('0x' || substr(w1, 61, 4))::BIGINT * 1 + ('0x' || substr(w1, 57, 4))::BIGINT * 65536 + ('0x' || substr(w1, 53, 4))::BIGINT * 294967296 + ('0x' || substr(w1, 49, 4))::BIGINT * 976710656 + ('0x' || substr(w1, 45, 4))::BIGINT * 709551616 + ('0x' || substr(w1, 41, 4))::BIGINT * 174706176 + ('0x' || substr(w1, 37, 4))::BIGINT * 543950336 + ('0x' || substr(w1, 33, 4))::BIGINT * 329220096 + ('0x' || substr(w1, 29, 4))::BIGINT * 768211456 + ('0x' || substr(w1, 25, 4))::BIGINT * 505980416 + ('0x' || substr(w1, 21, 4))::BIGINT * 932542976 + ('0x' || substr(w1, 17, 4))::BIGINT * 136475136 + ('0x' || substr(w1, 13, 4))::BIGINT * 34512896 + ('0x' || substr(w1, 9, 4))::BIGINT * 837152256 + ('0x' || substr(w1, 5, 4))::BIGINT * 610249216 + ('0x' || substr(w1, 1, 4))::BIGINT * 292619776) AS taker_asset_id_s0,
         (('0x' || substr(w1, 53, 4))::BIGINT * 4 + ('0x' || substr(w1, 49, 4))::BIGINT * 281474 + ('0x' || substr(w1, 45, 4))::BIGINT * 446744073 + ('0x' || substr(w1, 41, 4))::BIGINT * 819614629 + ('0x' || substr(w1, 37, 4))::BIGINT * 264337593 + ('0x' || substr(w1, 33, 4))::BIGINT * 628530496 + ('0x' || substr(w1, 29, 4))::BIGINT * 374607431 + ('0x' || substr(w1, 25, 4))::BIGINT * 272648361 + ('0x' || substr(w1, 21, 4))::BIGINT * 283019655 + ('0x' || substr(w1, 17, 4))::BIGINT * 976171195 + ('0x' || substr(w1, 13, 4))::BIGINT * 355444464 + ('0x' || substr(w1, 9, 4))::BIGINT * 408394965 + ('0x' || substr(w1, 5, 4))::BIGINT * 572481103 + ('0x' || substr(w1, 1, 4))::BIGINT * 121606201) AS taker_asset_id_s1,
         (('0x' || substr(w1, 45, 4))::BIGINT * 18 + ('0x' || substr(w1, 41, 4))::BIGINT * 1208925 + ('0x' || substr(w1, 37, 4))::BIGINT * 228162514 + ('0x' || substr(w1, 33, 4))::BIGINT * 858534827 + ('0x' || substr(w1, 29, 4))::BIGINT * 938463463 + ('0x' || substr(w1, 25, 4))::BIGINT * 141535718 + ('0x' || substr(w1, 21, 4))::BIGINT * 684832716 + ('0x' || substr(w1, 17, 4))::BIGINT * 196894323 + ('0x' || substr(w1, 13, 4))::BIGINT * 666416102 + ('0x' || substr(w1, 9, 4))::BIGINT * 245683966 + ('0x' || substr(w1, 5, 4))::BIGINT * 144422540 + ('0x' || substr(w1, 1, 4))::BIGINT * 875618958) AS taker_asset_id_s2,
         (('0x' || substr(w1, 37, 4))::BIGINT * 79 + ('0x' || substr(w1, 33, 4))::BIGINT * 5192296 + ('0x' || substr(w1, 29, 4))::BIGINT * 282366920 + ('0x' || substr(w1, 25, 4))::BIGINT * 198530623 + ('0x' || substr(w1, 21, 4))::BIGINT * 902918203 + ('0x' || substr(w1, 17, 4))::BIGINT * 647396689 + ('0x' || substr(w1, 13, 4))::BIGINT * 789423207 + ('0x' || substr(w1, 9, 4))::BIGINT * 639337626 + ('0x' || substr(w1, 5, 4))::BIGINT * 630673637 + ('0x' || substr(w1, 1, 4))::BIGINT * 827483896) AS taker_asset_id_s3,
         (('0x' || substr(w1, 29, 4))::BIGINT * 340 + ('0x' || substr(w1, 25, 4))::BIGINT * 22300745 + ('0x' || substr(w1, 21, 4))::BIGINT * 501637330 + ('0x' || substr(w1, 17, 4))::BIGINT * 304118053 + ('0x' || substr(w1, 13, 4))::BIGINT * 680763835 + ('0x' || substr(w1, 9, 4))::BIGINT * 538742295 + ('0x' || substr(w1, 5, 4))::BIGINT * 15087019 + ('0x' || substr(w1, 1, 4))::BIGINT * 742918515) AS taker_asset_id_s4,
         (('0x' || substr(w1, 21, 4))::BIGINT * 1461 + ('0x' || substr(w1, 17, 4))::BIGINT * 95780971 + ('0x' || substr(w1, 13, 4))::BIGINT * 101735386 + ('0x' || substr(w1, 9, 4))::BIGINT * 330301510 + ('0x' || substr(w1, 5, 4))::BIGINT * 639794667 + ('0x' || substr(w1, 1, 4))::BIGINT * 583297500) AS taker_asset_id_s5,
         (('0x' || substr(w1, 13, 4))::BIGINT * 6277 + ('0x' || substr(w1, 9, 4))::BIGINT * 411376139 + ('0x' || substr(w1, 5, 4))::BIGINT * 946667150 + ('0x' || substr(w1, 1, 4))::BIGINT * 778384329) AS taker_asset_id_s6,
         (('0x' || substr(w1, 5, 4))::BIGINT * 26959 + ('0x' || substr(w1, 1, 4))::BIGINT * 766847064) AS taker_asset_id_s7,
         (('0x' || substr(w1, 1, 4))::BIGINT * 1) AS taker_asset_id_s8,
         taker_asset_id_s0 AS taker_asset_id_v0,
         taker_asset_id_s1 + taker_asset_id_v0 // 1000000000 AS taker_asset_id_v1,
         taker_asset_id_s2 + taker_asset_id_v1 // 1000000000 AS taker_asset_id_v2,
         taker_asset_id_s3 + taker_asset_id_v2 // 1000000000 AS taker_asset_id_v3,
         taker_asset_id_s4 + taker_asset_id_v3 // 1000000000 AS taker_asset_id_v4,
         taker_asset_id_s5 + taker_asset_id_v4 // 1000000000 AS taker_asset_id_v5,
         taker_asset_id_s6 + taker_asset_id_v5 // 1000000000 AS taker_asset_id_v6,
         taker_asset_id_s7 + taker_asset_id_v6 // 1000000000 AS taker_asset_id_v7,
         taker_asset_id_s8 + taker_asset_id_v7 // 1000000000 AS taker_asset_id_v8,
         coalesce(nullif(ltrim(lpad(CAST(taker_asset_id_v8 % 1000000000 AS VARCHAR), 9, '0') || lpad(CAST(taker_asset_id_v7 % 1000000000 AS VARCHAR), 9, '0') || lpad(CAST(taker_asset_id_v6 % 1000000000 AS VARCHAR), 9, '0') || lpad(CAST(taker_asset_id_v5 % 1000000000 AS VARCHAR), 9, '0') || lpad(CAST(taker_asset_id_v4 % 1000000000 AS VARCHAR), 9, '0') || lpad(CAST(taker_asset_id_v3 % 1000000000 AS VARCHAR), 9, '0') || lpad(CAST(taker_asset_id_v2 % 1000000000 AS VARCHAR), 9, '0') || lpad(CAST(taker_asset_id_v1 % 1000000000 AS VARCHAR), 9, '0') || lpad(CAST(taker_asset_id_v0 % 1000000000 AS VARCHAR), 9, '0'), '0'), ''), '0') AS taker_asset_id,
         CAST(('0x' || substr(w2, 49, 16))::UBIGINT AS BIGINT) AS maker_amount, CAST(('0x' || substr(w3, 49, 16))::UBIGINT AS BIGINT) AS taker_amount, CAST(('0x' || substr(w4, 49, 16))::UBIGINT AS BIGINT) AS fee
  FROM words
), timed AS (
  SELECT d.*, b.block_time FROM decoded d JOIN chain_blocks b ON b.block_number = d.block_number
), live AS (
  SELECT tx_hash, CAST(log_index AS VARCHAR) AS log_index, maker, taker, '0' AS condition_id,
         CASE WHEN maker_asset_id = '0' THEN taker_asset_id ELSE maker_asset_id END AS asset_id,
         CASE WHEN maker_asset_id = '0' THEN maker_amount ELSE taker_amount END / 1e6 AS usdc_amount,
         CASE WHEN (CASE WHEN maker_asset_id = '0' THEN taker_amount ELSE maker_amount END) = 0 THEN 0e0
              ELSE CAST(CASE WHEN maker_asset_id = '0' THEN maker_amount ELSE taker_amount END AS DOUBLE)
                   / CAST(CASE WHEN maker_asset_id = '0' THEN taker_amount ELSE maker_amount END AS DOUBLE) END AS price,
         block_number, block_time AS traded_at
  FROM timed
)
, rec AS (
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
, incoming AS (SELECT tx_hash, log_index, maker, taker, condition_id, asset_id, usdc_amount, price, block_number, traded_at, 0 AS feed, CAST(page_id AS BIGINT) AS k1, CAST(position AS BIGINT) AS k2 FROM trades_out WHERE valid AND usdc_amount >= 50 UNION ALL SELECT tx_hash, log_index, maker, taker, condition_id, asset_id, usdc_amount, price, block_number, traded_at, 1 AS feed, block_number AS k1, CAST(log_index AS BIGINT) AS k2 FROM live),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY feed, k1, k2) AS rn
                          FROM incoming) x WHERE rn = 1)
SELECT tx_hash, log_index, maker, taker, condition_id, asset_id, usdc_amount, price, block_number, traded_at FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM trades s WHERE s.tx_hash = f.tx_hash AND s.log_index = f.log_index)
