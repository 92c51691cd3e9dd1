-- uses: removed_orders
SELECT * FROM order_reviews ANTI JOIN removed_orders USING (order_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, order_id NULLS LAST, review_score NULLS LAST,
        review_comment_title NULLS LAST, review_comment_message NULLS LAST, review_creation_date NULLS LAST
)
