-- The members ahead of a place are capped if the one at that place would then fit under the cap.
WITH members AS (
    SELECT ref_date, ticker, coalesce(sector, 'None') AS sector, market_cap
    FROM ({{daily_quotes}}) WHERE market_cap IS NOT NULL),
placed AS (
    SELECT *, sum(market_cap) OVER whole AS total, 2 / count(*) OVER whole AS cap,
           count(*) OVER whole - row_number() OVER rising AS ahead,
           (1 - ahead * cap) / sum(market_cap) OVER rising AS scale
    FROM members
    WINDOW whole AS (PARTITION BY ref_date, sector),
           rising AS (PARTITION BY ref_date, sector ORDER BY market_cap, ticker)),
solved AS (
    SELECT ref_date, sector, arg_min(scale, ahead) AS scale
    FROM placed WHERE scale * market_cap <= cap GROUP BY ALL)
SELECT ref_date, ticker, sector, market_cap, market_cap / total AS uncapped_weight,
       least(cap, solved.scale * market_cap) AS weight
FROM placed JOIN solved USING (ref_date, sector)
