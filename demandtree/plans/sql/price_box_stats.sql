WITH top AS (SELECT company, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue FROM vehicle_sales WHERE company IS NOT NULL
    GROUP BY company ORDER BY revenue DESC, company LIMIT 10),
v AS (SELECT company, price FROM vehicle_sales WHERE company IN (SELECT company FROM top) AND price IS NOT NULL),
q AS (SELECT company, quantile_cont(CAST(price AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(price AS DOUBLE), 0.5) AS median,
      quantile_cont(CAST(price AS DOUBLE), 0.75) AS q3 FROM v GROUP BY company)
SELECT q.company, q.q1, q.median, q.q3,
    min(v.price) FILTER (WHERE v.price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
    max(v.price) FILTER (WHERE v.price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
    CAST(count(*) FILTER (WHERE v.price < q.q1 - 1.5 * (q.q3 - q.q1) OR v.price > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS n_outliers
FROM q JOIN v USING (company) GROUP BY q.company, q.q1, q.median, q.q3
