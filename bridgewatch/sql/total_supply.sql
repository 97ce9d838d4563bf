SELECT chain,
       CAST(coalesce(sum(amount) FILTER (WHERE sender = '0x0000000000000000000000000000000000000000'), 0) AS DECIMAL(38,0)) AS minted,
       CAST(coalesce(sum(amount) FILTER (WHERE receiver = '0x0000000000000000000000000000000000000000'), 0) AS DECIMAL(38,0)) AS burned,
       CAST(coalesce(sum(amount) FILTER (WHERE sender = '0x0000000000000000000000000000000000000000'), 0)
          - coalesce(sum(amount) FILTER (WHERE receiver = '0x0000000000000000000000000000000000000000'), 0) AS DECIMAL(38,0)) AS supply
FROM transfers GROUP BY chain
