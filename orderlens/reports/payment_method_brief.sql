-- Orders per payment method, by outcome, and their share of all orders.
SELECT payment_method, count(*) AS total_orders,
       count_if(status = 'Delivered') AS delivered, count_if(status = 'Returned') AS returned,
       count_if(status = 'Cancelled') AS cancelled,
       CAST(round(CAST(count(*) * 100 AS DECIMAL(20, 0)) / CAST((SELECT count(*) FROM orders_clean) AS DECIMAL(18, 0)), 2) AS DOUBLE) AS pct
FROM orders_clean
GROUP BY payment_method
ORDER BY total_orders DESC, payment_method
