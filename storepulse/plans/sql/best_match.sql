-- uses: candidate_overlap
SELECT *
FROM (
    FROM candidate_overlap
    QUALIFY round(max(similarity_score) OVER (PARTITION BY category, price_sensitivity, query) - similarity_score, 3)
        <= 0.05
)
QUALIFY row_number() OVER (
    PARTITION BY category, price_sensitivity, query ORDER BY demand_score DESC, similarity_score DESC, productid
) = 1
