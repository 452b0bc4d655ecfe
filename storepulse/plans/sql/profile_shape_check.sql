-- uses: data_health_check
SELECT * FROM data_health_check WHERE check_name <> 'offsets'
