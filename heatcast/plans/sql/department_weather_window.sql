SELECT date, code_insee, temperature, ensoleillement
FROM meteo_mensuelle
WHERE (CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END) = '59' AND date BETWEEN DATE '2012-03-01' AND DATE '2014-02-28'
ORDER BY date, code_insee
