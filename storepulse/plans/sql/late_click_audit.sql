SELECT log_offset, userid, ts, mark - ts AS behind_ms, count(*)::INT AS windows_missed
FROM (
    SELECT *, unnest(range(1, 16)) AS step
    FROM (
        SELECT *, max(ts) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
        FROM clickstream
        WHERE userid IS NOT NULL AND ts IS NOT NULL
    )
)
WHERE (floor(ts / 60000)::BIGINT + step) * 60000 <= mark - 5000
GROUP BY ALL
