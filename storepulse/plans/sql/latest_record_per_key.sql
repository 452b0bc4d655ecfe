-- uses: archived_messages
SELECT topic, if(regexp_full_match(id, '[0-9]+'), ifnull(nullif(ltrim(id, '0'), ''), '0'), id) AS record_key, log_partition, log_offset,
       msg_value
FROM (
    SELECT *, if(topic = 'live-user-profile', '$.userid', '$.productid') AS path,
           json_extract_string(doc, path) AS id, json_type(doc, path) AS id_type
    FROM archived_messages
)
WHERE id_type IN ('VARCHAR', 'BIGINT', 'UBIGINT')
  AND (topic IN ('live-user-profile', 'live-product-profile') OR topic IN ('inventory', 'product-metadata') AND id <> '')
QUALIFY row_number() OVER (PARTITION BY topic, record_key ORDER BY log_offset DESC, log_partition DESC) = 1
