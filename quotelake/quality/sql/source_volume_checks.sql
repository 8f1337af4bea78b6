WITH bands(check_name, check_year, low, high) AS (VALUES
    ('quotes', 2021, 1380, 1620), ('quotes', 2022, 1610, 1890), ('quotes', 2023, 2160, 2540),
    ('quotes', 2024, 2530, 2970), ('quotes', 2025, 3220, 3780), ('quotes', 2026, 2350, 2800),
    ('sellers', 2021, 7, 7), ('sellers', 2022, 8, 9), ('sellers', 2023, 12, 13),
    ('sellers', 2024, 15, 16), ('sellers', 2025, 19, 20), ('sellers', 2026, 21, 22),
    ('items', 0, 150000, 450000), ('audit_rows', 0, 250000, 900000)
), measured(check_name, check_year, observed) AS (
    SELECT 'quotes', registered_year, count(*) FROM scoped_quotes GROUP BY ALL
    UNION ALL SELECT 'sellers', registered_year, count(DISTINCT seller_id) FROM scoped_quotes GROUP BY ALL
    UNION ALL SELECT 'items', 0, count(DISTINCT id) FROM quote_items
    UNION ALL SELECT 'audit_rows', 0, count(DISTINCT id) FROM quote_audit
)
SELECT check_name, check_year, observed::DOUBLE AS observed, low::DOUBLE AS band_low, high::DOUBLE AS band_high,
       (observed BETWEEN low AND high) IS TRUE AS ok
FROM bands LEFT JOIN measured USING (check_name, check_year)
