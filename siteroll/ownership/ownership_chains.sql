-- The distinct pairs in which one company owns another, or itself, through a chain of any length.
WITH RECURSIVE links AS ${ownership_links}, chains AS (
    FROM links
    UNION
    SELECT chains.owner, links.owned FROM chains JOIN links ON links.owner = chains.owned
)
FROM chains
