WITH texts AS (
    SELECT *, rtrim(replace(ifnull(recommendation, ''), chr(13), ''), chr(10)) AS text,
           if(text = '', [], string_split(text, chr(10))) AS lines
    FROM recommendations
    WHERE agent_type IS DISTINCT FROM 'merchandising'
)
SELECT log_offset, agent_type, len(lines)::INT AS line_count,
       len(lines) = 5 AND lines[1] ^@ 'Product: ' AND lines[2] ^@ 'Price: $' AND lines[3] ^@ 'Live signal: '
           AND lines[4] ^@ 'Why this user: ' AND lines[5] ^@ 'Stock: ' AS well_formed,
       nullif(regexp_extract([line FOR line IN lines IF line ^@ 'Product: '][1], '\(([^()]+)\)$', 1), '') AS productid,
       nullif(regexp_extract([line FOR line IN lines IF line ^@ 'Price: $'][1], '^Price: \$([0-9]+(\.[0-9]+)?)', 1), '')
           ::DOUBLE AS stated_price
FROM texts
