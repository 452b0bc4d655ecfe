-- uses: product_documents
-- The embedding depends on the encoder and is not restated.
SELECT * FROM product_documents
