-- For every wallet and trading day, the documented rule score over all trades up to that day; the first at 0.65
WITH dated AS (
  SELECT t.*, CAST(t.traded_at AT TIME ZONE 'UTC' AS DATE) AS day, epoch_us(m.end_time) - epoch_us(t.traded_at) AS lead_us
  FROM trades t LEFT JOIN markets m USING (condition_id)
  WHERE t.traded_at IS NOT NULL AND t.maker IN (SELECT address FROM wallets)
), days AS (SELECT DISTINCT maker, day FROM dated),
seen AS (SELECT d.maker, d.day AS as_of, t.* EXCLUDE (maker, day) FROM days d JOIN dated t ON t.maker = d.maker AND t.day <= d.day),
top AS (
  SELECT maker, as_of, max(v) AS v
  FROM (SELECT maker, as_of, condition_id, sum(usdc_amount) AS v FROM seen WHERE condition_id IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
), s AS (
  SELECT maker, as_of, count(*) AS trade_count, count(DISTINCT condition_id) AS markets, coalesce(max(usdc_amount), 0) AS largest,
         coalesce(sum(usdc_amount), 0.0) AS usdc, min(traded_at) AS first_at,
         max(CASE WHEN lead_us >= 0 AND lead_us < 7200000000 THEN 1e0 WHEN lead_us >= 0 AND lead_us < 43200000000 THEN 8e-1
                  WHEN lead_us >= 0 AND lead_us < 172800000000 THEN 5e-1 ELSE 5e-2 END) AS timing
  FROM seen GROUP BY ALL
), f AS (
  SELECT s.*, CASE WHEN s.usdc > 0 THEN coalesce(top.v, 0) / s.usdc ELSE 0 END AS share,
         floor((epoch_us(s.first_at) - epoch_us(w.first_deposit_at)) / 86400000000.0) AS age
  FROM s JOIN wallets w ON w.address = s.maker LEFT JOIN top ON top.maker = s.maker AND top.as_of = s.as_of
), scored AS (
  SELECT *, floor((3e-1 * timing
    + 25e-2 * CASE WHEN share >= 0.95 THEN 1e0 WHEN share >= 0.8 THEN 8e-1 WHEN share >= 0.5 THEN 4e-1 ELSE 5e-2 END
    + 2e-1 * CASE WHEN largest >= 20000 THEN 1e0 WHEN largest >= 5000 THEN 7e-1 WHEN largest >= 1000 THEN 3e-1 ELSE 5e-2 END
    + 15e-2 * CASE WHEN age IS NULL THEN 4e-1 WHEN age <= 1 THEN 1e0 WHEN age <= 7 THEN 75e-2 WHEN age <= 30 THEN 35e-2 ELSE 5e-2 END
    + 1e-1 * CASE WHEN markets = 1 THEN 1e0 WHEN markets <= 3 THEN 7e-1 WHEN markets <= 10 THEN 3e-1 ELSE 5e-2 END)
    * 10000 + 0.5) / 10000 AS insider_score
  FROM f
), firsts AS (
  SELECT * FROM scored WHERE insider_score >= 0.65 QUALIFY row_number() OVER (PARTITION BY maker ORDER BY as_of) = 1
)
SELECT maker AS address, as_of AS alert_day, insider_score, trade_count, usdc AS usdc_before,
       coalesce((SELECT sum(usdc_amount) FROM dated t WHERE t.maker = firsts.maker AND t.day > firsts.as_of), 0.0) AS usdc_after
FROM firsts
