WITH v AS (
    SELECT date, CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END AS departement, sign(sum(CAST(round(temperature * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(temperature * 100) AS BIGINT))) + count(temperature)) // (2 * count(temperature))) / 100.0 AS valeur
    FROM meteo_mensuelle
    WHERE date BETWEEN DATE '2010-01-01' AND DATE '2015-12-31'
    GROUP BY 1, 2
),
nat AS (SELECT date, avg(valeur) AS moyenne_nationale FROM v GROUP BY 1)
SELECT v.date, v.valeur AS valeur_departement, nat.moyenne_nationale
FROM v JOIN nat ON nat.date = v.date WHERE v.departement = '59'
