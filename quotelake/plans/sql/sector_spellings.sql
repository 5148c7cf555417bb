SELECT sector,
       first(sector) OVER (PARTITION BY lower(trim(sector, ' ')) ORDER BY count(*) DESC, sector)
           AS usual_sector,
       count(*) AS raw_rows
FROM raw_quotes WHERE trim(sector, ' ') <> ''
GROUP BY sector
QUALIFY sector <> usual_sector
