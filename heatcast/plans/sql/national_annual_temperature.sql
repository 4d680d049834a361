WITH d AS (
    SELECT CAST(year(date) AS INTEGER) AS annee, CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END AS departement, avg(temperature) AS t
    FROM meteo_mensuelle GROUP BY 1, 2
)
SELECT annee, avg(t) AS temperature_moyenne FROM d GROUP BY 1
