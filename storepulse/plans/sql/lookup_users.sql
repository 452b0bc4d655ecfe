-- uses: current_users
SELECT calls.*, profile.userid IS NOT NULL AS found, profile.* EXCLUDE (userid)
FROM (SELECT DISTINCT call_id, userid FROM tool_calls WHERE tool = 'user_profile') calls
LEFT JOIN current_users profile ON profile.userid = calls.userid
