SELECT review_score, count(*) AS n_reviews,
    sum((SELECT count(*) FROM order_items AS i WHERE i.order_id = r.order_id))::BIGINT AS n_item_rows
FROM order_reviews AS r
WHERE review_score IS NOT NULL
GROUP BY review_score
