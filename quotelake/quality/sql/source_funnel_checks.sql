WITH bands(check_name, check_year, low, high) AS (VALUES
    ('conversion', 2021, 0.075, 0.115), ('conversion', 2022, 0.115, 0.155), ('conversion', 2023, 0.165, 0.205),
    ('conversion', 2024, 0.215, 0.265), ('conversion', 2025, 0.285, 0.345), ('conversion', 2026, 0.40, 0.58),
    ('open_share', 2026, 0.10, 0.36), ('partner_share', 2026, 0.27, 0.39),
    ('architect_share', 2021, 0.06, 0.14), ('architect_share', 2026, 0.23, 0.33),
    ('own_channel_share', 2021, 0.54, 0.69), ('own_channel_share', 2026, 0.34, 0.48), ('seasonality', 0, 2.4, 3.8)
), with_channel AS (
    SELECT registered_year, coalesce(c.subtype, '') AS channel_group
    FROM scoped_quotes AS q JOIN current_registry AS c ON c.id = q.channel_id AND c.kind = 'channel'
), measured(check_name, check_year, observed) AS (
    SELECT 'conversion', registered_year, count(*) FILTER (phase = 6) / count(*) FROM scoped_quotes
    WHERE phase IN (6, 7)
      AND (registered_year >= 2026 OR registered_at + INTERVAL 180 DAY <= (SELECT now FROM business_clock))
    GROUP BY ALL
    UNION ALL SELECT 'open_share', registered_year, count(*) FILTER (phase NOT IN (6, 7)) / count(*)
    FROM scoped_quotes GROUP BY ALL
    UNION ALL SELECT 'partner_share', registered_year, count(partner_id) / count(*) FROM scoped_quotes GROUP BY ALL
    UNION ALL SELECT 'architect_share', registered_year, count(*) FILTER (channel_group = 'ARQUITETOS') / count(*)
    FROM with_channel GROUP BY ALL
    UNION ALL SELECT 'own_channel_share', registered_year, count(*) FILTER (channel_group = 'CANAL_PROPRIO') / count(*)
    FROM with_channel GROUP BY ALL
    UNION ALL SELECT 'seasonality', 0, count(*) FILTER (month(registered_at) IN (8, 9, 10, 11))
        / nullif(count(*) FILTER (month(registered_at) IN (1, 2)), 0)
    FROM scoped_quotes WHERE registered_year BETWEEN 2021 AND 2025
)
SELECT check_name, check_year, observed, low::DOUBLE AS band_low, high::DOUBLE AS band_high,
       (observed BETWEEN band_low AND band_high) IS TRUE AS ok
FROM bands LEFT JOIN measured USING (check_name, check_year)
