SELECT DISTINCT call_id, userid::VARCHAR AS msg_key, NULL::VARCHAR AS run_id, userid,
       ifnull(agent_type, 'mcp-client') AS agent_type, recommendation,
       strftime(make_timestamp(epoch_us(called_at)), '%Y-%m-%d %H:%M:%S') AS published_at
FROM tool_calls
WHERE tool = 'publish' AND userid IS NOT NULL AND recommendation IS NOT NULL
