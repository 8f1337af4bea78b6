SELECT * FROM (VALUES
    (0, 10, 'Crítico', 'Excelente'), (10, 15, 'Ruim', 'Boa'), (15, 25, 'Regular', 'Regular'),
    (25, 40, 'Boa', 'Ruim'), (40, 100, 'Excelente', 'Crítico')
) AS levels(above, up_to, conversion_band, loss_band)
