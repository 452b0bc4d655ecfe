-- uses: decode_clickstream AS clickstream, decode_cart_updates AS cart_updates, live_user_profile
SELECT userid, '{"userid":' || userid || '}' AS msg_key, * EXCLUDE (userid, window_end)
FROM live_user_profile
