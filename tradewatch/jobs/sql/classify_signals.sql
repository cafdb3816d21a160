-- Detectors fired and severity bands per wallet
SELECT address,
       coalesce(insider_score >= 0.65, false) AS rules_fired,
       coalesce(anomaly_score >= 0.85, false) AS ml_fired,
       CASE WHEN coalesce(insider_score >= 0.65, false) AND coalesce(anomaly_score >= 0.85, false) THEN 'BOTH'
            WHEN coalesce(insider_score >= 0.65, false) THEN 'RULES'
            WHEN coalesce(anomaly_score >= 0.85, false) THEN 'ML' END AS source,
       CASE WHEN insider_score IS NULL THEN NULL WHEN insider_score >= 0.85 THEN 'high'
            WHEN insider_score >= 0.65 THEN 'medium' ELSE 'low' END AS insider_band,
       CASE WHEN anomaly_score IS NULL THEN NULL WHEN anomaly_score >= 0.85 THEN 'high'
            WHEN anomaly_score >= 0.65 THEN 'medium' ELSE 'low' END AS anomaly_band,
       CASE WHEN global_score IS NULL THEN NULL WHEN global_score >= 0.85 THEN 'high'
            WHEN global_score >= 0.65 THEN 'medium' ELSE 'low' END AS global_band,
       CASE WHEN global_score IS NULL THEN NULL WHEN global_score >= 0.8 THEN 'high'
            WHEN global_score >= 0.5 THEN 'medium' ELSE 'low' END AS profile_band,
       CASE WHEN anomaly_score IS NULL THEN NULL WHEN anomaly_score >= 0.85 THEN 'high'
            WHEN anomaly_score >= 0.5 THEN 'medium' ELSE 'low' END AS ml_band
FROM wallets
