-- uses: decode_product_metadata
SELECT * REPLACE ([log_offset, log_partition] AS log_offset) FROM decode_product_metadata
