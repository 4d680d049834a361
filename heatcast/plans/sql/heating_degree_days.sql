WITH normals AS (
    SELECT CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END AS departement,
           CAST(month(date) AS INTEGER) AS mois,
           avg(temperature) AS normal,
           count(DISTINCT date) AS nb_dates
    FROM meteo_mensuelle GROUP BY 1, 2
)
SELECT n.departement, n.mois, coalesce(t.seuil, 16.0) AS seuil,
       n.normal + 0.0 AS temperature_corrigee,
       CASE WHEN n.normal IS NULL THEN 0.0
            ELSE greatest(0.0, coalesce(t.seuil, 16.0) - (n.normal + 0.0)) * day(last_day(make_date(2026, n.mois, 1)))
       END AS dju
FROM normals n LEFT JOIN seuils_chauffage t ON t.departement = n.departement
