-- 4-5-4 periods in 13-week quarters on the fiscal years.
WITH f AS ({fiscal_years}),
p AS (
    SELECT *, CAST(least(floor((fiscal_week_of_year - 1) / 13), 3) AS INTEGER) AS qq,
           CASE WHEN fiscal_week_of_year = 53 THEN 3
                WHEN (fiscal_week_of_year - 1) % 13 <= 3 THEN 1
                WHEN (fiscal_week_of_year - 1) % 13 <= 8 THEN 2 ELSE 3 END AS poq
    FROM f
)
SELECT date_day, fiscal_year_number, week_start_date, week_end_date, fiscal_week_of_year,
       CAST(dense_rank() OVER (PARTITION BY qq * 3 + poq ORDER BY fiscal_week_of_year) AS INTEGER) AS fiscal_week_of_period,
       CAST(qq * 3 + poq AS INTEGER) AS fiscal_period_number, CAST(qq + 1 AS INTEGER) AS fiscal_quarter_number,
       CAST(poq AS INTEGER) AS fiscal_period_of_quarter
FROM p
