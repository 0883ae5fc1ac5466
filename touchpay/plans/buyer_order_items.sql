WITH cohort AS (
    SELECT user_id FROM guest_payments
    GROUP BY user_id, root_session_id
    HAVING count(DISTINCT order_id) >= 2
),
buyers AS (
    SELECT DISTINCT p.user_id FROM payments p
    WHERE p.is_test_flag = 0 AND p.payment_status_inclusion_flag = 1 AND p.platform = 'storefront'
      AND p.user_id IN (SELECT user_id FROM cohort)
      AND p.payment_created_at_pt >= TIMESTAMP '2025-11-24 00:00:00'
      AND p.payment_created_at_pt < TIMESTAMP '2025-12-01 00:00:00'
)
SELECT order_id,
       list({'order_item_sku': order_item_sku, 'order_item_name': order_item_name,
             'quantity': order_line_quantity, 'unit_price': order_line_amount}
            ORDER BY order_item_sku NULLS LAST, order_item_name NULLS LAST,
                     order_line_quantity NULLS LAST, order_line_amount NULLS LAST) AS order_items
FROM order_lines
WHERE platform = 'storefront' AND user_id IN (SELECT user_id FROM buyers)
GROUP BY order_id
