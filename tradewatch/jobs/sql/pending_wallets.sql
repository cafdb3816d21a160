-- Wallets whose funding time is still unknown
SELECT address FROM wallets WHERE first_deposit_at IS NULL
