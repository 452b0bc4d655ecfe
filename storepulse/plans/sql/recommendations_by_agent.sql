SELECT ifnull(agent_type, 'unknown') AS agent_type, count(*) AS events FROM recommendations GROUP BY 1
