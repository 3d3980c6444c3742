-- uses: associate_day_base
WITH bands (band_nbr, band, above, up_to) AS (VALUES
    (1, '<0.25', -1, 0.25), (2, '0.25-0.50', 0.25, 0.5), (3, '0.50-0.75', 0.5, 0.75),
    (4, '0.75-1.00', 0.75, 1), (5, '1.00-1.25', 1, 1.25), (6, '>1.25', 1.25, 99)
)
SELECT band_nbr, band, count(sales_associate) AS n_rows,
       count(DISTINCT sales_associate) AS n_associates
FROM bands
LEFT JOIN (SELECT sales_associate,
                  log10(date_diff('month', first_selling_date, business_date) + 1) AS log_tenure
           FROM associate_day_base) ON log_tenure > above AND log_tenure <= up_to
GROUP BY band_nbr, band
