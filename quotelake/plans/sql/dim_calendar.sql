WITH days AS (
    SELECT range::DATE AS d, (SELECT today FROM business_clock) AS today,
           ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
            'Novembro', 'Dezembro'][month(range)] AS month_name
    FROM range(DATE '2021-01-01', DATE '2028-01-01', INTERVAL 1 DAY)
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS calendar_date,
       year(d)::INTEGER AS year_no, month(d)::INTEGER AS month_no, day(d)::INTEGER AS day_no,
       quarter(d)::INTEGER AS quarter_no, ((quarter(d) + 1) // 2)::INTEGER AS half_no,
       strftime(d, '%V')::INTEGER AS iso_week, strftime(d, '%u')::INTEGER AS iso_weekday,
       strftime(d, '%j')::INTEGER AS day_of_year,
       ['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'][iso_weekday] AS day_name,
       month_name, month_name[:3] AS month_short,
       strftime(d, '%Y-%m') AS year_month, format('{}-T{}', year_no, quarter_no) AS year_quarter,
       format('{}-S{}', year_no, half_no) AS year_half, strftime(d, '%Y-W%V') AS year_week,
       iso_weekday < 6 AS is_workday, NOT is_workday AS is_weekend,
       date_key - 10000 - (date_key % 10000 = 229)::INTEGER AS prior_year_key,
       prior_year_key - 10000 AS two_years_key,
       d <= today AS is_elapsed, year_month = strftime(today, '%Y-%m') AS is_current_month,
       year_no = year(today) AS is_current_year, strftime(d, '%m%d') <= strftime(today, '%m%d') AS is_comparable
FROM days
UNION ALL BY NAME
SELECT -1 AS date_key, -1 AS year_no, -1 AS month_no, -1 AS day_no, -1 AS quarter_no, -1 AS half_no, -1 AS iso_week,
       -1 AS iso_weekday, -1 AS day_of_year, 'Data inválida' AS day_name, 'Data inválida' AS month_name,
       'n/d' AS month_short, 'n/d' AS year_month, 'n/d' AS year_quarter, 'n/d' AS year_half, 'n/d' AS year_week,
       false AS is_workday, false AS is_weekend, -1 AS prior_year_key, -1 AS two_years_key, false AS is_elapsed,
       false AS is_current_month, false AS is_current_year, false AS is_comparable
