SELECT CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END AS departement, CAST(month(date) AS INTEGER) AS mois,
       avg(temperature) AS temperature_normale, count(DISTINCT date) AS nb_dates
FROM meteo_mensuelle GROUP BY 1, 2
