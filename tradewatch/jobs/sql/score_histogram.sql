-- Ten score bins for flagged and for all wallets, empty bins kept
WITH b AS (
  SELECT CAST(least(greatest(floor(coalesce(global_score, insider_score, 0) * 10), 0), 9) AS INTEGER) AS bin,
         coalesce(global_score, 0) >= 0.5 AS is_flagged
  FROM wallets
), bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10)),
scopes AS (SELECT * FROM (VALUES ('flagged'), ('all')) s(scope))
SELECT s.scope, bins.bin,
       CAST((SELECT count(*) FROM b WHERE b.bin = bins.bin AND (s.scope = 'all' OR b.is_flagged)) AS BIGINT) AS count
FROM scopes s CROSS JOIN bins
