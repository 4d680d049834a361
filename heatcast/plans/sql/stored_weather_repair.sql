WITH stored AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS date,
           CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END AS departement,
           code_insee, temperature, ensoleillement, strftime(date, '%Y%m') AS ym, loaded_at
    FROM meteo_mensuelle
)
SELECT * FROM stored
QUALIFY row_number() OVER (PARTITION BY code_insee, date
                           ORDER BY loaded_at DESC NULLS LAST, temperature DESC NULLS LAST,
                                    ensoleillement DESC NULLS LAST, departement DESC NULLS LAST) = 1
