SELECT chain, transaction_hash, log_index, sender, receiver, amount,
       CASE WHEN sender = '0x0000000000000000000000000000000000000000' THEN 'mint'
            WHEN receiver = '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb' AND sender <> '0xbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb' THEN 'redeem' ELSE 'other' END AS route
FROM transfers WHERE chain = 'destination'
