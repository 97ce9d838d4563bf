SELECT call_id, timezone('UTC', ts) AS ts, lower(caller) AS caller, method, lower(owner) AS owner, amount, succeeded
FROM token_calls
WHERE chain = 'destination' AND method IN ('mint', 'burnFrom') AND lower(caller) <> '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb'
