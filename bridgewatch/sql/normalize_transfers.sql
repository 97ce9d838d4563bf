SELECT chain, transaction_hash, log_index, block_number, timezone('UTC', ts) AS ts,
       timezone('UTC', landed_at) AS landed_at,
       lower(return_values."from") AS sender, lower(return_values."to") AS receiver,
       CASE WHEN regexp_full_match(return_values."value", '[0-9]+') AND length(ltrim(return_values."value", '0')) <= 38
            THEN TRY_CAST(return_values."value" AS DECIMAL(38,0)) END AS amount,
       return_values."value" AS amount_text
FROM pushed_transfers
