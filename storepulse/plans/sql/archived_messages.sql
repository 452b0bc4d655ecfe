-- Each message once; doc is its value if that is a JSON object.
SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
FROM (SELECT DISTINCT *, try_cast(msg_value AS JSON) AS parsed FROM topic_log)
