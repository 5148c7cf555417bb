SELECT ref_date, ticker, longName AS company_name, first(ticker) OVER company AS main_ticker, price,
       first(price) OVER company AS main_price, price / main_price - 1 AS premium
FROM ({{daily_prices}}) WHERE longName <> ''
WINDOW company AS (PARTITION BY ref_date, longName ORDER BY volume DESC NULLS LAST, ticker)
QUALIFY ticker <> main_ticker
