-- Seven headline counts
SELECT (SELECT count(*) FROM wallets) AS total_wallets,
       (SELECT count(*) FROM wallets WHERE coalesce(global_score, 0) >= 0.5) AS flagged_wallets,
       (SELECT count(*) FROM wallets WHERE first_deposit_at IS NOT NULL) AS enriched_wallets,
       (SELECT count(*) FROM wallets WHERE insider_score IS NOT NULL) AS scored_wallets,
       (SELECT count(*) FROM trades) AS total_trades,
       (SELECT count(*) FROM trades WHERE block_number = 0) AS historical_trades,
       (SELECT count(*) FROM trades WHERE block_number > 0) AS live_trades
