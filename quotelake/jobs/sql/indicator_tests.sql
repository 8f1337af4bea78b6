WITH star(test_no, group_key, value) AS (
    SELECT 1, fact_year::TEXT, count(*) FROM fact_quotes GROUP BY ALL
    UNION ALL SELECT 2, fact_year::TEXT, sum(gross) FROM fact_quotes GROUP BY ALL
    UNION ALL SELECT 3, fact_year::TEXT, count(*) FROM fact_won_quotes GROUP BY ALL
    UNION ALL SELECT 4, fact_year::TEXT, sum(net) FROM fact_won_quotes GROUP BY ALL
    UNION ALL SELECT 5, fact_year::TEXT, sum(amount) FROM fact_commissions GROUP BY ALL
    UNION ALL SELECT 6, fact_year::TEXT, max(net) FROM fact_won_quotes GROUP BY ALL
    UNION ALL SELECT 7, CASE phase WHEN 6 THEN 'GANHO' WHEN 7 THEN 'PERDIDO' ELSE 'ABERTO' END, count(*)
    FROM fact_quotes GROUP BY ALL
    UNION ALL SELECT 8, channel_group, count(*) FROM fact_quotes JOIN dim_channel USING (channel_key)
    WHERE channel_group IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 9, seller_key::TEXT, sum(net) FROM fact_won_quotes GROUP BY ALL
    UNION ALL SELECT 10, fact_year::TEXT, count(*) FILTER (is_overdue = 1) FROM fact_instalments GROUP BY ALL
), wins AS (
    SELECT q.id, q.net, year(min(entered_at))::TEXT AS won_year
    FROM scoped_quotes AS q JOIN current_quote_phases AS t ON t.quote_id = q.id
    WHERE q.phase = 6 AND t.phase = 6 GROUP BY ALL
), straight(test_no, group_key, value) AS (
    SELECT 1, registered_year::TEXT, count(*) FROM scoped_quotes GROUP BY ALL
    UNION ALL SELECT 2, registered_year::TEXT, sum(gross) FROM scoped_quotes GROUP BY ALL
    UNION ALL SELECT 3, won_year, count(*) FROM wins GROUP BY ALL
    UNION ALL SELECT 4, won_year, sum(net) FROM wins GROUP BY ALL
    UNION ALL SELECT 5, if(regexp_full_match(competence, '\d{4}-(0[1-9]|1[0-2])'), competence[:4], '-1')::INTEGER::TEXT,
                     sum(amount)
    FROM current_commissions WHERE quote_id IN (SELECT id FROM scoped_quotes) GROUP BY ALL
    UNION ALL SELECT 6, won_year, max(net) FROM wins GROUP BY ALL
    UNION ALL SELECT 7, phase_group, count(*) FROM scoped_quotes GROUP BY ALL
    UNION ALL SELECT 8, c.subtype, count(*)
    FROM scoped_quotes AS q JOIN current_registry AS c ON c.id = q.channel_id AND c.kind = 'channel'
    WHERE c.subtype IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 9, seller_id::TEXT, sum(net) FROM scoped_quotes WHERE phase = 6 GROUP BY ALL
    UNION ALL SELECT 10, year(due_on)::TEXT, count(*) FILTER (NOT is_paid AND due_on < (SELECT today FROM business_clock))
    FROM current_instalments WHERE cancelled_on IS NULL AND quote_id IN (SELECT id FROM scoped_quotes) GROUP BY 2
), aligned AS (
    SELECT test_no, group_key, coalesce(star.value, 0)::DECIMAL(24, 2) AS star_value,
           coalesce(straight.value, 0)::DECIMAL(24, 2) AS source_value
    FROM star FULL JOIN straight USING (test_no, group_key)
)
SELECT *, star_value = source_value AS ok FROM aligned
