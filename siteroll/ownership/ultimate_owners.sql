-- No shortest chain is longer than the number of companies below its top, which ends the cycles.
WITH RECURSIVE links AS ${ownership_links}, walks AS (
    SELECT owner AS top_owner, owner AS company, 0 AS depth, count(*) AS longest
    FROM ${ownership_chains}
    WHERE owner NOT IN (SELECT owned FROM links)
    GROUP BY owner
    UNION
    SELECT top_owner, owned, depth + 1, longest
    FROM walks JOIN links ON owner = company
    WHERE depth < longest
)
SELECT company AS cnpj_basico, top_owner, min(depth) AS depth
FROM walks
WHERE company <> top_owner
GROUP BY ALL
