-- uses: latest_metadata
SELECT DISTINCT source, target
FROM (SELECT productid AS source, unnest(similar_products) AS target FROM latest_metadata)
WHERE source <> '' AND target NOT IN ('', source) AND target IN (SELECT productid FROM latest_metadata)
