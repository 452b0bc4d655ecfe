-- uses: profile_at_order, user_profile_windows, product_profile_history, query_cosines
WITH purchases AS (
    SELECT cart.*, prior_sensitivity,
           (SELECT sum(e.price::VARCHAR::DECIMAL(30, 10)) FROM cart_updates e
            WHERE e.userid = cart.userid AND e.log_offset < cart.log_offset) AS spent,
           (SELECT count(e.price) FROM cart_updates e
            WHERE e.userid = cart.userid AND e.log_offset < cart.log_offset) AS priced
    FROM cart_updates cart JOIN profile_at_order USING (log_offset)
    WHERE action = 'purchase'
),
shoppers AS (
    SELECT log_offset, logged_at, prior_sensitivity,
           ifnull(nullif(active_interest_category, ''), 'unknown') AS category,
           CASE WHEN spent >= 130 * priced THEN 'premium' WHEN spent >= 80 * priced THEN 'mid-range' ELSE 'budget' END
           || CASE sign(recent_cart_adds - recent_searches)
                  WHEN 1 THEN ' versatile everyday ' WHEN -1 THEN ' trendy popular ' ELSE ' comfortable classic ' END
           || category || ' shoe' AS query
    FROM purchases JOIN user_profile_windows USING (userid)
    WHERE epoch_ms(window_end) <= ts AND prior_sensitivity <> 'unknown'
    QUALIFY row_number() OVER (PARTITION BY log_offset ORDER BY window_end DESC) = 1
),
nearest AS (
    SELECT query, productid, category, round(cosine, 3) AS score FROM query_cosines
    QUALIFY row_number() OVER (PARTITION BY query, category ORDER BY round(cosine, 9) DESC, productid) <= 5
),
qualified AS (
    SELECT log_offset, productid, demand_score, score,
           coalesce(if(on_sale, sale_price, NULL), price, 0)::VARCHAR::DECIMAL(18, 2) AS eff_price,
           ifnull(round(max(score) OVER (PARTITION BY log_offset) - score, 3) <= 0.05, false) AS is_match
    FROM shoppers JOIN product_profile_history USING (category) LEFT JOIN nearest USING (query, category, productid)
    WHERE valid_from < logged_at AND ifnull(valid_to >= logged_at, true) AND stock IS DISTINCT FROM 0
      AND CASE prior_sensitivity WHEN 'high' THEN eff_price <= 90 WHEN 'medium' THEN eff_price BETWEEN 80 AND 120
                                 ELSE true END
),
picks AS (
    SELECT log_offset, list(productid) AS allowed, if(bool_or(is_match), 'match', 'fallback') AS basis,
           first(productid ORDER BY is_match DESC, demand_score DESC, score DESC, productid) AS picked_id
    FROM qualified
    GROUP BY log_offset
)
SELECT log_offset, userid, productid AS bought_id, picked_id, basis,
       CASE WHEN query IS NULL THEN 'not_eligible' WHEN picked_id IS NULL THEN 'no_product'
            WHEN picked_id = productid THEN 'hit' WHEN list_contains(allowed, productid) THEN 'allowed'
            ELSE 'excluded' END AS outcome
FROM purchases LEFT JOIN shoppers USING (log_offset) LEFT JOIN picks USING (log_offset)
