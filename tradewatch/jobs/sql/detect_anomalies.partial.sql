-- Every maker of trades, and whether it is a registered wallet
SELECT DISTINCT t.maker, t.maker IN (SELECT address FROM wallets) AS registered FROM trades t WHERE t.maker IS NOT NULL
