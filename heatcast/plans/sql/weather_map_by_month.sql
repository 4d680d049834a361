WITH m AS (
    SELECT CAST(year(date) AS INTEGER) AS annee, CAST(month(date) AS INTEGER) AS mois,
           CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END AS departement, sign(sum(CAST(round(temperature * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(temperature * 100) AS BIGINT))) + count(temperature)) // (2 * count(temperature))) / 100.0 AS valeur
    FROM meteo_mensuelle GROUP BY 1, 2, 3
),
b AS (SELECT min(valeur) AS lo, max(valeur) AS hi FROM m)
SELECT m.annee, m.mois, m.departement, d.nom, m.valeur, b.lo AS valeur_min, b.hi AS valeur_max
FROM m JOIN departements d ON d.code = m.departement, b
