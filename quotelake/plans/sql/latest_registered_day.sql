-- The greatest complete day texts in the partition list.
SELECT max([dat_ano_rffc, dat_mes_rffc, dat_dia_rffc]) AS day_key
FROM catalog_partitions
WHERE dat_ano_rffc IS NOT NULL AND dat_mes_rffc IS NOT NULL AND dat_dia_rffc IS NOT NULL
