WITH neighbours AS (
    SELECT ref_date, ticker, price,
           lag(price) OVER history AS previous_price, lead(price) OVER history AS next_price
    FROM ({{daily_prices}})
    WINDOW history AS (PARTITION BY ticker ORDER BY ref_date))
SELECT neighbours.*, pow(10, exponent) AS scale, price / scale AS corrected_price
FROM neighbours, range(-20, 21) AS powers(exponent)
WHERE exponent <> 0
  AND abs(corrected_price / previous_price - 1) < 0.3
  AND abs(corrected_price / next_price - 1) < 0.3
