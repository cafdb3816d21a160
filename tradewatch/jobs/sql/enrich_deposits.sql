WITH flat AS (
  SELECT e.request_id, CAST(t.i AS INTEGER) AS position, e.l[t.i + 1].hash AS tx_hash, e.to_address, e.token,
         e.category, e.l[t.i + 1].metadata.blockTimestamp AS ts
  FROM (SELECT request_id, to_address, token, category, result.transfers AS l FROM transfer_pages
        WHERE result.transfers IS NOT NULL) e, range(len(e.l)) t(i)
), parsed AS (
  SELECT request_id, position, tx_hash, to_address, token, category,
         CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
              THEN TRY_CAST(CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}:\d{2})$') THEN ts ELSE ts || 'Z' END AS TIMESTAMPTZ)
         END AS block_time
  FROM flat
), transfers AS (SELECT * FROM parsed WHERE block_time IS NOT NULL)
, firsts AS (
  SELECT lower(to_address) AS address, arg_min(tx_hash, (block_time, tx_hash)) AS tx, min(block_time) AS at
  FROM transfers WHERE lower(token) = '0xc011a7e2a1c0ffee5eedbeefcafe000000001234' AND category = 'erc20'
  GROUP BY lower(to_address))
SELECT w.address,
       CASE WHEN w.first_deposit_at IS NULL AND f.at IS NOT NULL THEN f.tx ELSE w.first_deposit_tx END AS first_deposit_tx,
       CASE WHEN w.first_deposit_at IS NULL AND f.at IS NOT NULL THEN f.at ELSE w.first_deposit_at END AS first_deposit_at,
       w.insider_score, w.anomaly_score, w.global_score, w.flagged, w.scored_at
FROM wallets w LEFT JOIN firsts f ON f.address = w.address
