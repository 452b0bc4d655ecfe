SELECT count(*) AS events FROM recommendations
