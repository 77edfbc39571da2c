-- Territory values outside the known set, NULL included.
SELECT TERRITORY AS territory, count(*) AS row_count FROM order_lines
WHERE TERRITORY IS NULL OR TERRITORY NOT IN ('NA', 'EMEA', 'APAC', 'Japan') GROUP BY TERRITORY
