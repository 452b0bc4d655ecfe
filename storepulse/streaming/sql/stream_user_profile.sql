-- uses: live_user_profile
SELECT * FROM live_user_profile
