-- Coverage counts of stored scores and three sample wallets
SELECT (SELECT count(*) FROM wallets WHERE insider_score >= 0.65) AS high_rule,
       (SELECT count(*) FROM wallets WHERE insider_score IS NOT NULL) AS rule_scored,
       (SELECT count(*) FROM wallets WHERE global_score IS NOT NULL) AS global_scored,
       (SELECT count(*) FROM wallets
         WHERE coalesce(coalesce(global_score, insider_score, 0) >= 0.5, false)
            OR coalesce(anomaly_score >= 0.85, false) OR coalesce(insider_score >= 0.5, false)) AS any_signal,
       coalesce((SELECT list(address ORDER BY insider_score DESC, address)
                 FROM (SELECT address, insider_score FROM wallets WHERE insider_score >= 0.5
                       ORDER BY insider_score DESC, address LIMIT 3)), CAST([] AS VARCHAR[])) AS samples
