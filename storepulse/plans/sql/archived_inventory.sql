-- uses: decode_inventory
SELECT * REPLACE ([log_offset, log_partition] AS log_offset) FROM decode_inventory
