-- uses: summary_gauges
SELECT * FROM summary_gauges
