-- Second page of ten of the flagged list matching 'A' (case ignored), lowest model score first
WITH f AS (SELECT * FROM wallets WHERE coalesce(global_score, 0) >= 0.5 AND address ILIKE '%A%'),
t AS (SELECT count(*) AS total FROM f)
SELECT CAST(rank AS INTEGER) AS rank, address, insider_score, anomaly_score, global_score, flagged, first_deposit_at,
       scored_at, total, CAST(ceil(total / 10) AS BIGINT) AS pages
FROM (SELECT *, row_number() OVER (ORDER BY coalesce(anomaly_score, 0), address) AS rank FROM f) r, t
WHERE rank > 10 AND rank <= 20
