-- uses: product_documents
WITH requests AS (
    SELECT DISTINCT call_id, query, if(category IN (SELECT category FROM product_documents), category, '') AS wanted
    FROM tool_calls
    WHERE tool = 'search'
),
asked AS (
    SELECT call_id, lower(word) AS word, count(*) AS uses,
           sqrt(sum(count(*) ** 2) OVER (PARTITION BY call_id)) AS length
    FROM (SELECT call_id, unnest(regexp_extract_all(query, '[A-Za-z0-9]+')) AS word FROM requests)
    GROUP BY 1, 2
),
written AS (
    SELECT productid, lower(word) AS word, count(*) AS uses,
           sqrt(sum(count(*) ** 2) OVER (PARTITION BY productid)) AS length
    FROM (SELECT productid, unnest(regexp_extract_all(document, '[A-Za-z0-9]+')) AS word FROM product_documents)
    GROUP BY 1, 2
),
cosines AS (
    SELECT call_id, productid,
           (sum(asked.uses * written.uses) / any_value(asked.length * written.length))::DECIMAL(10, 9) AS cosine
    FROM asked JOIN written USING (word)
    GROUP BY ALL
)
SELECT call_id, (row_number() OVER (PARTITION BY call_id ORDER BY cosine DESC, productid))::INT AS rank,
       productid, name, category, price_tier, round(cosine, 3)::DOUBLE AS similarity_score
FROM cosines JOIN requests USING (call_id) JOIN product_documents USING (productid)
WHERE wanted IN ('', category)
QUALIFY rank <= 5
