-- uses: promotion_ranking, current_products
SELECT rank::INT AS rank, ranked.* EXCLUDE (rank, channel), sale_price, channel
FROM promotion_ranking ranked JOIN current_products USING (productid)
WHERE rank <= 3
