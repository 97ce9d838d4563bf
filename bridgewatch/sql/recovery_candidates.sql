WITH head AS (SELECT max(block_number) AS hi FROM transfers WHERE chain = 'origin')
SELECT chain, transaction_hash, log_index, block_number, sender, amount
FROM transfers, head
WHERE chain = 'origin' AND receiver = '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb'
  AND sender <> '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb'
  AND block_number BETWEEN head.hi - 5000 AND head.hi
