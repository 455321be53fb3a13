SELECT * REPLACE (strftime(data_inicio_ativ, '%d-%m-%Y') AS data_inicio_ativ)
FROM ${roster} r
WHERE r.data_inicio_ativ BETWEEN DATE '2024-08-15' AND DATE '2024-09-15'
