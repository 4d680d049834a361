SELECT CAST(year(date) AS INTEGER) AS annee, CAST(month(date) AS INTEGER) AS mois,
       strftime(make_date(2000, CAST(month(date) AS INTEGER), 1), '%b') AS mois_label,
       sign(sum(CAST(round(temperature * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(temperature * 100) AS BIGINT))) + count(temperature)) // (2 * count(temperature))) / 100.0 AS temperature_moyenne
FROM meteo_mensuelle WHERE year(date) IN (2010, 2015, 2020)
GROUP BY 1, 2 ORDER BY 1, 2
