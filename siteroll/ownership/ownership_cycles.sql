WITH chains AS ${ownership_chains}
SELECT down.owner AS cnpj_basico, min(down.owned) AS ring_id, count(*) AS ring_size
FROM chains down JOIN chains back ON back.owner = down.owned AND back.owned = down.owner
GROUP BY ALL
