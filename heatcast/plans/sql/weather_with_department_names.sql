SELECT w.date, CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END AS departement, w.code_insee, w.temperature, w.ensoleillement, d.nom
FROM meteo_mensuelle w LEFT JOIN departements d ON d.code = (CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END)
