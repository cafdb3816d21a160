-- Strongest entry-timing tier per maker against its markets' end times
SELECT maker, max(CASE WHEN lead_us >= 0 AND lead_us < 7200000000 THEN 1e0
                       WHEN lead_us >= 0 AND lead_us < 43200000000 THEN 8e-1
                       WHEN lead_us >= 0 AND lead_us < 172800000000 THEN 5e-1
                       ELSE 5e-2 END) AS timing_factor
FROM (SELECT t.maker, epoch_us(m.end_time) - epoch_us(t.traded_at) AS lead_us
      FROM trades t LEFT JOIN markets m ON t.condition_id = m.condition_id
      WHERE t.maker IS NOT NULL) x
GROUP BY maker
