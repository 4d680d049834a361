WITH monthly AS (
    SELECT CAST(year(date) AS INTEGER) AS annee, CAST(month(date) AS INTEGER) AS mois,
           CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END AS departement,
           sign(sum(CAST(round(temperature * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(temperature * 100) AS BIGINT))) + count(temperature)) // (2 * count(temperature))) / 100.0 AS temperature_moyenne,
           sign(sum(CAST(round(ensoleillement * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(ensoleillement * 100) AS BIGINT))) + count(ensoleillement)) // (2 * count(ensoleillement))) / 100.0 AS ensoleillement_moyen
    FROM meteo_mensuelle GROUP BY 1, 2, 3
)
SELECT annee, departement, avg(temperature_moyenne) AS temperature_moyenne,
       avg(ensoleillement_moyen) AS ensoleillement_moyen
FROM monthly GROUP BY 1, 2
