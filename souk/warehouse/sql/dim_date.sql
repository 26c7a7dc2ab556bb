-- Calendar from 2023-01-01 to 2027-12-31.
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key,
       full_date,
       CAST(day(full_date) AS INTEGER) AS day,
       CAST(month(full_date) AS INTEGER) AS month,
       CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(year(full_date) AS INTEGER) AS year,
       CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
       dayname(full_date) AS day_name,
       monthname(full_date) AS month_name,
       isodow(full_date) IN (6, 7) AS is_weekend
FROM (
    SELECT CAST(d AS DATE) AS full_date
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS t(d)
) AS spine
