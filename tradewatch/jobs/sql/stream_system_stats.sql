-- Trade counts over every appended row
SELECT count(*) AS total_trades, count(*) FILTER (WHERE block_number = 0) AS historical_trades,
       count(*) FILTER (WHERE block_number > 0) AS live_trades
FROM trades
