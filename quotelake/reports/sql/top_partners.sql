WITH partners AS (
    SELECT p.partner_type, p.title AS partner_title, count(*) AS sale_count, sum(net)::DECIMAL(24, 2) AS net_total,
           coalesce(sum(partner_fee), 0)::DECIMAL(24, 2) AS fee_total
    FROM dated_sales AS s JOIN dim_partner AS p ON p.partner_key = s.partner_id AND p.partner_key NOT IN (-1, -2)
    WHERE won_year IN (2025, 2026) GROUP BY ALL
)
SELECT partner_type, partner_title,
       (row_number() OVER (ORDER BY net_total DESC, partner_title, partner_type))::INTEGER AS rank_no,
       sale_count, net_total, fee_total
FROM partners QUALIFY rank_no <= 12
