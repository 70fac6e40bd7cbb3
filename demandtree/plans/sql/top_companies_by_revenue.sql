WITH top AS (SELECT company, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue FROM vehicle_sales WHERE company IS NOT NULL
    GROUP BY company ORDER BY revenue DESC, company LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, company) AS INTEGER) AS revenue_rank, company, revenue FROM top
