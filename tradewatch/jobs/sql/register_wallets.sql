-- Makers of stored trades that wallets lacks, as new unscored wallets
SELECT DISTINCT t.maker AS address, CAST(NULL AS VARCHAR) AS first_deposit_tx, CAST(NULL AS TIMESTAMPTZ) AS first_deposit_at,
       CAST(NULL AS DOUBLE) AS insider_score, CAST(NULL AS DOUBLE) AS anomaly_score, CAST(NULL AS DOUBLE) AS global_score,
       false AS flagged, CAST(NULL AS TIMESTAMPTZ) AS scored_at
FROM trades t WHERE t.maker IS NOT NULL AND t.maker NOT IN (SELECT address FROM wallets)
