WITH members AS (
    SELECT period_kind, date_trunc(period_kind, registered_at)::DATE AS period_start, cut_name, member_key,
           count(*) AS quote_count, count(*) FILTER (phase = 6) AS won_count, count(*) FILTER (phase = 7) AS lost_count
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS period_kind FROM quotes_in_cuts) GROUP BY ALL
), rates AS (
    SELECT *, 100 * won_count / quote_count AS conversion_all, 100 * lost_count / quote_count AS loss_all,
           100 * won_count / nullif(won_count + lost_count, 0) AS conversion_closed,
           100 * lost_count / nullif(won_count + lost_count, 0) AS loss_closed
    FROM members
)
SELECT rates.*, conversion_band
FROM rates LEFT JOIN service_levels ON conversion_closed > above AND conversion_closed <= up_to
