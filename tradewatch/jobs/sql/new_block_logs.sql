-- Raw logs after a cursor 3,000 blocks behind the head, with the large-gap rule
SELECT l.* FROM chain_logs l, (SELECT max(block_number) AS head FROM chain_blocks) h
WHERE l.block_number > h.head - 1000 AND l.block_number <= h.head
