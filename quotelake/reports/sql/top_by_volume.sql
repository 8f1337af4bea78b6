WITH members AS (
    SELECT cut_name, year(closed_at)::INTEGER AS won_year, member_key, count(*) AS sale_count,
           sum(net)::DECIMAL(24, 2) AS net_total
    FROM quotes_in_cuts
    WHERE phase = 6 AND closed_at IS NOT NULL AND customer_key IS NOT NULL
      AND cut_name IN ('seller', 'customer', 'channel', 'partner')
    GROUP BY ALL
)
SELECT cut_name, won_year,
       (row_number() OVER (PARTITION BY cut_name, won_year ORDER BY sale_count DESC, net_total DESC, member_key))::INTEGER
           AS rank_no,
       member_key, sale_count, net_total
FROM members QUALIFY rank_no <= 10
