-- Every owner with every company below it, and the length of the shortest chain between them.
WITH RECURSIVE links AS MATERIALIZED {{rows ownership_links}},
chains (owner, owned, depth) USING KEY (owner, owned) AS (
    SELECT owner, owned, 1 FROM links
    UNION ALL
    SELECT DISTINCT chains.owner, links.owned, depth + 1
    FROM chains
    JOIN links ON links.owner = chains.owned
    ANTI JOIN recurring.chains seen ON seen.owner = chains.owner AND seen.owned = links.owned
)
FROM chains
