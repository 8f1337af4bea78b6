WITH latest AS (
    SELECT * FROM fact_funnel_position QUALIFY position_key = max(position_key) OVER ()
), pairs(check_no, observed, expected) AS (VALUES
    (1, (SELECT count(*) FROM fact_quotes), (SELECT count(*) FROM scoped_quotes)),
    (2, (SELECT count(*) FROM fact_won_quotes), (SELECT count(*) FROM scoped_quotes WHERE phase = 6)),
    (3, (SELECT sum(net) FROM fact_won_quotes), (SELECT sum(net) FROM scoped_quotes WHERE phase = 6)),
    (4, (SELECT sum(gross) FROM fact_quotes), (SELECT sum(gross) FROM scoped_quotes)),
    (5, (SELECT sum(amount) FROM fact_commissions),
        (SELECT sum(amount) FROM current_commissions WHERE quote_id IN (SELECT id FROM scoped_quotes))),
    (6, (SELECT sum(line_total) FROM fact_quote_items WHERE is_cancelled = 0),
        (SELECT sum(line_total) FROM current_quote_items
         WHERE cancelled_at IS NULL AND quote_id IN (SELECT id FROM scoped_quotes))),
    (7, (SELECT count(*) FROM fact_instalments),
        (SELECT count(*) FROM current_instalments
         WHERE cancelled_on IS NULL AND quote_id IN (SELECT id FROM scoped_quotes))),
    (8, (SELECT count(*) - count(DISTINCT quote_id) FROM fact_quotes), 0),
    (9, (SELECT count(*) - count(DISTINCT quote_id) FROM fact_won_quotes), 0),
    (10, (SELECT count(*) - count(DISTINCT customer_key) FROM dim_customer), 0),
    (11, (SELECT count(*) - count(DISTINCT date_key) FROM dim_calendar), 0),
    (12, (SELECT count(*) FROM fact_quotes WHERE is_open = 1 AND closed_key <> -1), 0),
    (13, (SELECT count(*) FROM fact_quotes WHERE is_open = 0 AND closed_key = -1), 0),
    (14, (SELECT count(*) FROM service_levels WHERE up_to < 100 AND up_to NOT IN (SELECT above FROM service_levels)), 0),
    (15, (SELECT sum(quote_count)::BIGINT FROM latest WHERE phase NOT IN (6, 7)),
        (SELECT count(*) FROM fact_quotes WHERE is_open = 1)),
    (16, (SELECT sum(quote_count)::BIGINT FROM latest WHERE phase = 6), (SELECT count(*) FROM fact_quotes WHERE is_won = 1)),
    (17, (SELECT count(*) FROM dim_calendar), 2557)
), amounts AS (
    SELECT check_no, coalesce(observed, 0)::DECIMAL(24, 2) AS observed, coalesce(expected, 0)::DECIMAL(24, 2) AS expected
    FROM pairs
)
SELECT *, if(check_no BETWEEN 3 AND 6, abs(observed - expected) <= 0.5, observed = expected) AS ok FROM amounts
