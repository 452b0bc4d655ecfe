-- uses: query_cosines
SELECT call_id, (row_number() OVER (PARTITION BY call_id ORDER BY round(cosine, 9) DESC, productid))::INT AS rank,
       productid, category, round(cosine, 3) AS similarity_score
FROM (SELECT DISTINCT call_id, query, ifnull(category, '') AS wanted FROM tool_calls WHERE tool = 'search')
JOIN query_cosines USING (query)
WHERE wanted IN ('', category)
QUALIFY rank <= 5
