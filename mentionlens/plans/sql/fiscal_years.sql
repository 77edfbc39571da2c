-- Week-based fiscal years (December year end, Sunday weeks) over the order history.
WITH b AS (SELECT min(CAST(ORDERDATE AS DATE)) AS lo, max(CAST(ORDERDATE AS DATE)) AS hi FROM order_lines),
days AS (SELECT CAST(d AS DATE) AS date_day FROM b, range(b.lo, b.hi, INTERVAL 1 DAY) r(d)),
weeks AS (SELECT date_day AS week_start_date, CAST(date_day + 6 AS DATE) AS week_end_date FROM days WHERE dayofweek(date_day) = 0),
closing AS (
    SELECT year(week_start_date) AS y, week_end_date,
           row_number() OVER (PARTITION BY year(week_start_date)
                              ORDER BY abs(week_end_date - last_day(make_date(year(week_start_date), 12, 1))), week_end_date) AS r
    FROM weeks WHERE month(week_start_date) = 12
),
ends AS (SELECT y, week_end_date AS e FROM closing WHERE r = 1),
years AS (
    SELECT CAST(y - 1 AS INTEGER) AS fiscal_year_number, CAST(lag(e) OVER (ORDER BY e) + 1 AS DATE) AS fiscal_year_start_date,
           e AS fiscal_year_end_date
    FROM ends
)
SELECT d.date_day, y.fiscal_year_number, y.fiscal_year_start_date, y.fiscal_year_end_date, w.week_start_date, w.week_end_date,
       CAST(dense_rank() OVER (PARTITION BY y.fiscal_year_number ORDER BY w.week_start_date) AS INTEGER) AS fiscal_week_of_year
FROM days d JOIN weeks w ON d.date_day BETWEEN w.week_start_date AND w.week_end_date
JOIN years y ON y.fiscal_year_start_date IS NOT NULL AND d.date_day BETWEEN y.fiscal_year_start_date AND y.fiscal_year_end_date
