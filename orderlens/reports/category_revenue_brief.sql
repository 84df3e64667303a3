-- Delivered orders, units, revenue and share of all line revenue per category.
WITH per_order AS (
  SELECT p.category, i.order_id, sum(i.quantity) AS units, sum(i.total_price) AS revenue
  FROM order_items_clean i
  JOIN orders_clean o ON o.order_id = i.order_id AND o.status = 'Delivered'
  JOIN products_clean p ON p.product_id = i.product_id
  GROUP BY p.category, i.order_id),
everything AS (SELECT CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue FROM order_items_clean)
SELECT category, count(*) AS total_orders, sum(units) AS units_sold,
       CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       CAST(round(CAST(sum(revenue) * 100 AS DECIMAL(22, 2)) / (SELECT revenue FROM everything), 2) AS DOUBLE) AS share_pct
FROM per_order
GROUP BY category
ORDER BY total_revenue DESC, category
