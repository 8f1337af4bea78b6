WITH dimensions AS (
    SELECT 'dim_customer' AS table_name, count(*) AS members, count(*) FILTER (customer_key < 0) AS special,
           count(*) FILTER (is_recurrent) AS recurrent
    FROM dim_customer
    UNION ALL BY NAME
    SELECT 'dim_partner' AS table_name, count(*) AS members, count(*) FILTER (partner_key < 0) AS special FROM dim_partner
    UNION ALL BY NAME
    SELECT 'dim_seller' AS table_name, count(*) AS members, count(*) FILTER (seller_key < 0) AS special,
           count(*) FILTER (is_active) AS active
    FROM dim_seller
    UNION ALL BY NAME
    SELECT 'dim_channel' AS table_name, count(*) AS members, count(*) FILTER (channel_key < 0) AS special FROM dim_channel
    UNION ALL BY NAME
    SELECT 'dim_calendar' AS table_name, count(*) AS members, count(*) FILTER (date_key < 0) AS special,
           count(*) FILTER (is_workday) AS workdays,
           count(*) FILTER (year_no >= 2023 AND prior_year_key NOT IN (SELECT date_key FROM dim_calendar)) AS no_prior_year,
           count(*) FILTER (year_no >= 2023 AND two_years_key NOT IN (SELECT date_key FROM dim_calendar)) AS no_two_years
    FROM dim_calendar
), facts(table_name, fact_year, "rows", "keys") AS (
    SELECT 'fact_quotes', fact_year, count(*), count(DISTINCT quote_id) FROM fact_quotes GROUP BY ALL
    UNION ALL SELECT 'fact_won_quotes', fact_year, count(*), count(DISTINCT quote_id) FROM fact_won_quotes GROUP BY ALL
), wide AS (
    SELECT *, 0 AS fact_year FROM dimensions UNION ALL BY NAME SELECT * FROM facts
)
SELECT table_name, measure, fact_year, amount
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (table_name, fact_year)) INTO NAME measure VALUE amount)
