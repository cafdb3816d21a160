WITH logs AS (
  SELECT l.*, lower(l.address) = '0x5e11e7c0a57ab1e5ca1ef00d0b5e55edfa11ed01'
              AND coalesce(lower(l.topics[1]) = '0xdce31ca20daef11582fa009ba77219e96ebea066d811bd7125a881425910bf4d', false)
              AS is_fill
  FROM chain_logs l
), checked AS (
  SELECT logs.*,
    CASE WHEN len(topics) < 4
              OR NOT coalesce(regexp_matches(topics[2], '^0x[0-9a-fA-F]{64}$'), false)
              OR NOT coalesce(regexp_matches(topics[3], '^0x[0-9a-fA-F]{64}$'), false)
              OR NOT coalesce(regexp_matches(topics[4], '^0x[0-9a-fA-F]{64}$'), false) THEN 'bad_topics'
         WHEN NOT coalesce(regexp_matches(data, '^0x[0-9a-fA-F]{320}$'), false) THEN 'bad_data'
         WHEN NOT (substr(lower(data), 131, 48) = repeat('0', 48) AND substr(lower(data), 179, 1) <= '7'
                   AND substr(lower(data), 195, 48) = repeat('0', 48) AND substr(lower(data), 243, 1) <= '7'
                   AND substr(lower(data), 259, 48) = repeat('0', 48) AND substr(lower(data), 307, 1) <= '7')
              THEN 'amount_overflow'
         WHEN b.block_number IS NULL THEN 'missing_block' END AS reason
  FROM logs LEFT JOIN chain_blocks b ON b.block_number = logs.block_number
  WHERE is_fill
)
SELECT a.block_number, a.logs, a.other, CAST(coalesce(c.loaded, 0) AS BIGINT) AS loaded,
       CAST(coalesce(c.rejected, 0) AS BIGINT) AS rejected
FROM (SELECT block_number, count(*) AS logs, count(*) FILTER (WHERE NOT is_fill) AS other FROM logs GROUP BY block_number) a
LEFT JOIN (SELECT block_number, count(*) FILTER (WHERE reason IS NULL) AS loaded,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM checked GROUP BY block_number) c
  ON a.block_number = c.block_number
