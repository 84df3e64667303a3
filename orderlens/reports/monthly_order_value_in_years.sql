-- Delivered orders and average order value per month of 2022 and 2023.
WITH order_totals AS (
  SELECT o.order_id, date_format(o.order_date, 'yyyy-MM') AS year_month, sum(i.total_price) AS revenue
  FROM orders_clean o JOIN order_items_clean i ON i.order_id = o.order_id
  WHERE o.status = 'Delivered' AND o.order_year IN (2022, 2023)
  GROUP BY o.order_id, o.order_date)
SELECT year_month, count(*) AS total_orders,
       CAST(round(CAST(sum(revenue) AS DECIMAL(20, 2)) / CAST(count(*) AS DECIMAL(12, 0)), 2) AS DOUBLE) AS avg_order_value
FROM order_totals
GROUP BY year_month
ORDER BY year_month
