SELECT cut_name, member_key, year(period_start)::INTEGER AS registered_year,
       * EXCLUDE (period_kind, period_start, cut_name, member_key)
FROM conversion_by_period WHERE period_kind = 'year' AND cut_name IN ('unit', 'seller', 'channel', 'partner')
