SELECT * FROM sold_by_period WHERE cut_name IN ('all', 'seller', 'channel', 'partner')
