-- Each click once for each of its 15 windows.
SELECT userid, event_type, category, epoch_ms((floor(ts / 60000)::BIGINT + step) * 60000) AS window_end
FROM (SELECT *, unnest(range(1, 16)) AS step FROM clickstream)
WHERE userid IS NOT NULL AND ts IS NOT NULL
