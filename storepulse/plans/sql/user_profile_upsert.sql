-- uses: current_users, live_user_profile
SELECT * EXCLUDE (window_end), if(userid IN (SELECT userid FROM current_users), 'updated', 'inserted') AS outcome
FROM live_user_profile
UNION ALL BY NAME
SELECT * EXCLUDE (updated_at), 'kept' AS outcome
FROM current_users ANTI JOIN live_user_profile USING (userid)
