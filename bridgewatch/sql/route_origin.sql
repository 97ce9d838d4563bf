SELECT chain, transaction_hash, log_index, sender, receiver, amount,
       CASE WHEN sender = '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb' THEN 'bridge_back'
            WHEN receiver = '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb' THEN 'deposit' ELSE 'other' END AS route
FROM transfers WHERE chain = 'origin'
