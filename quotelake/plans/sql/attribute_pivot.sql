SELECT batch_id, replace(symbol, '.SA', '') AS ticker, symbol,
       last(value ORDER BY pos) FILTER (attribute = 'longName') AS longName,
       last(value ORDER BY pos) FILTER (attribute = 'sector') AS sector,
       last(value ORDER BY pos) FILTER (attribute = 'marketCap') AS marketCap,
       last(value ORDER BY pos) FILTER (attribute = 'volume') AS volume,
       last(value ORDER BY pos) FILTER (attribute = 'quoteType') AS quoteType,
       last(value ORDER BY pos) FILTER (attribute = 'regularMarketPrice') AS regularMarketPrice,
       last(value ORDER BY pos) FILTER (attribute = 'open') AS open,
       last(value ORDER BY pos) FILTER (attribute = 'dayLow') AS dayLow,
       last(value ORDER BY pos) FILTER (attribute = 'dayHigh') AS dayHigh
FROM quote_attributes
GROUP BY batch_id, symbol
QUALIFY row_number() OVER (PARTITION BY batch_id, ticker ORDER BY min(pos)) = 1
