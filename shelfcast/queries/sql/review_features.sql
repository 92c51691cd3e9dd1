SELECT review_id, order_id,
    length(review_comment_message)::INT AS review_message_length,
    CASE
        WHEN review_score IN (1, 2) THEN 'negative' WHEN review_score = 3 THEN 'neutral'
        WHEN review_score IN (4, 5) THEN 'positive'
    END AS review_sentiment
FROM order_reviews
