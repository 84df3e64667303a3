-- The ten customers with the highest delivered spend.
WITH order_totals AS (
  SELECT o.order_id, o.customer_id, sum(i.total_price) AS spend
  FROM orders_clean o JOIN order_items_clean i ON i.order_id = o.order_id
  WHERE o.status = 'Delivered'
  GROUP BY o.order_id, o.customer_id),
spend AS (
  SELECT customer_id, count(*) AS orders, sum(spend) AS spend FROM order_totals GROUP BY customer_id)
SELECT c.customer_id, c.name, c.customer_segment, c.city, s.orders, CAST(s.spend AS DOUBLE) AS total_spend
FROM spend s JOIN customers_clean c ON c.customer_id = s.customer_id
ORDER BY s.spend DESC, c.customer_id
LIMIT 10
