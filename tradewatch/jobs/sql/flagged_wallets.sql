-- First page of 25 of the flagged list, highest global score first
WITH f AS (SELECT * FROM wallets WHERE coalesce(global_score, 0) >= 0.5),
t AS (SELECT count(*) AS total FROM f)
SELECT CAST(rank AS INTEGER) AS rank, address, insider_score, anomaly_score, global_score, flagged, first_deposit_at,
       scored_at, total, CAST(ceil(total / 25) AS BIGINT) AS pages
FROM (SELECT *, row_number() OVER (ORDER BY coalesce(global_score, 0) DESC, address) AS rank FROM f) r, t
WHERE rank <= 25
