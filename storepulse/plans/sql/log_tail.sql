SELECT DISTINCT topic, log_partition, log_offset,
       max(log_offset) OVER (PARTITION BY topic, log_partition) + 1 AS end_offset,
       logged_at::TIMESTAMP AS logged_at, msg_key, msg_value
FROM topic_log
QUALIFY log_offset >= end_offset - 20000
