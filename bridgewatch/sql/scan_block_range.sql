WITH head AS (SELECT max(block_number) AS hi FROM transfers WHERE chain = 'origin')
SELECT t.* FROM transfers t, head
WHERE t.chain = 'origin' AND t.block_number BETWEEN head.hi - 5000 AND head.hi
