-- The cosine of every usable query vector with every usable product vector.
SELECT query, productid, category, list_cosine_similarity(q.embedding::DOUBLE[], p.embedding::DOUBLE[]) AS cosine
FROM query_vectors q JOIN product_vectors p ON len(q.embedding) = len(p.embedding)
WHERE list_dot_product(q.embedding::DOUBLE[], q.embedding::DOUBLE[]) > 0
  AND list_dot_product(p.embedding::DOUBLE[], p.embedding::DOUBLE[]) > 0
