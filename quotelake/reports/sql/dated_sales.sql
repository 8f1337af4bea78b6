SELECT *, closed_at::DATE AS won_on, year(closed_at)::INTEGER AS won_year
FROM scoped_quotes WHERE phase = 6 AND closed_at IS NOT NULL
