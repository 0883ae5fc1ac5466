SELECT payment_id, order_id, payment_created_at_pt, loaded_at,
       (epoch_us(loaded_at) - epoch_us(payment_created_at_pt)) / 3600000000.0 AS delay_hours
FROM payments
WHERE (epoch_us(loaded_at) - epoch_us(payment_created_at_pt)) > 24 * 3600000000
