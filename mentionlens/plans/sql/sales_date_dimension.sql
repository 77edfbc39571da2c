-- Date dimension over the sales period, last day excluded.
WITH b AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM sales_feed),
days AS (SELECT CAST(d AS DATE) AS date_day FROM b, range(b.lo, b.hi, INTERVAL 1 DAY) r(d))
SELECT date_day,
       CAST(date_day - 1 AS DATE) AS prior_date_day, CAST(date_day + 1 AS DATE) AS next_date_day,
       CAST(date_day - INTERVAL 1 YEAR AS DATE) AS prior_year_date_day,
       CAST(date_day - 364 AS DATE) AS prior_year_over_year_date_day,
       CAST(dayofweek(date_day) + 1 AS INTEGER) AS day_of_week, CAST(isodow(date_day) AS INTEGER) AS day_of_week_iso,
       dayname(date_day) AS day_of_week_name, CAST(day(date_day) AS INTEGER) AS day_of_month,
       CAST(dayofyear(date_day) AS INTEGER) AS day_of_year,
       CAST(date_day - CAST(dayofweek(date_day) AS INTEGER) AS DATE) AS week_start_date,
       CAST(date_day - CAST(dayofweek(date_day) AS INTEGER) + 6 AS DATE) AS week_end_date,
       CAST(ceil(dayofyear(date_day) / 7.0) AS INTEGER) AS week_of_year,
       CAST(date_trunc('week', date_day) AS DATE) AS iso_week_start_date,
       CAST(date_trunc('week', date_day) + INTERVAL 6 DAY AS DATE) AS iso_week_end_date,
       CAST(weekofyear(date_day) AS INTEGER) AS iso_week_of_year,
       CAST(date_day - 364 - CAST(dayofweek(date_day - 364) AS INTEGER) AS DATE) AS prior_year_week_start_date,
       CAST(weekofyear(date_day - 364) AS INTEGER) AS prior_year_iso_week_of_year,
       CAST(month(date_day) AS INTEGER) AS month_of_year, monthname(date_day) AS month_name,
       CAST(date_trunc('month', date_day) AS DATE) AS month_start_date, last_day(date_day) AS month_end_date,
       CAST(quarter(date_day) AS INTEGER) AS quarter_of_year,
       CAST(date_trunc('quarter', date_day) AS DATE) AS quarter_start_date,
       CAST(date_trunc('quarter', date_day) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end_date,
       CAST(year(date_day) AS INTEGER) AS year_number,
       CAST(date_trunc('year', date_day) AS DATE) AS year_start_date,
       CAST(date_trunc('year', date_day) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) AS year_end_date
FROM days
