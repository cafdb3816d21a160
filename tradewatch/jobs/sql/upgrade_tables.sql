-- Current wallet rows plus first-layout rows not yet current
SELECT address, first_deposit_tx, first_deposit_at, insider_score, anomaly_score, global_score, flagged, scored_at
FROM wallets
UNION ALL
SELECT o.address, o.first_deposit_tx, o.first_deposit_at, o.insider_score, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       o.flagged, o.scored_at
FROM old_wallets o WHERE NOT EXISTS (SELECT 1 FROM wallets w WHERE w.address = o.address)
