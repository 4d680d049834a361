WITH clean AS (
    SELECT TRY_CAST(annee AS INTEGER) AS annee,
           CASE WHEN length(code_departement) < 2 THEN lpad(code_departement, 2, '0')
                ELSE code_departement END AS code_departement,
           TRY_CAST(part_thermosensible AS DOUBLE) AS part_thermosensible,
           TRY_CAST(thermosensibilite_totale AS DOUBLE) AS thermosensibilite_totale_kWh_DJU,
           TRY_CAST(conso_thermosensible AS DOUBLE) AS conso_usages_thermosensibles_MWh,
           TRY_CAST(conso_non_thermosensible AS DOUBLE) AS conso_usages_non_thermosensibles_MWh,
           TRY_CAST(dju_a_tr AS DOUBLE) AS dju_a_tr
    FROM conso_departements
    WHERE TRY_CAST(part_thermosensible AS DOUBLE) IS NOT NULL
),
monthly AS (
    SELECT CAST(year(date) AS INTEGER) AS annee, CAST(month(date) AS INTEGER) AS mois,
           CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END AS departement,
           sign(sum(CAST(round(temperature * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(temperature * 100) AS BIGINT))) + count(temperature)) // (2 * count(temperature))) / 100.0 AS temperature_moyenne,
           sign(sum(CAST(round(ensoleillement * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(ensoleillement * 100) AS BIGINT))) + count(ensoleillement)) // (2 * count(ensoleillement))) / 100.0 AS ensoleillement_moyen
    FROM meteo_mensuelle GROUP BY 1, 2, 3
),
annual AS (
    SELECT annee, departement, avg(temperature_moyenne) AS temperature_moyenne,
           avg(ensoleillement_moyen) AS ensoleillement_moyen
    FROM monthly GROUP BY 1, 2
),
j AS (
    SELECT c.*, a.temperature_moyenne, a.ensoleillement_moyen
    FROM clean c JOIN annual a ON a.annee = c.annee AND a.departement = c.code_departement
    WHERE c.annee = 2019
),
xs AS (SELECT unnest(['temperature_moyenne', 'ensoleillement_moyen']) AS x_name),
ys AS (SELECT unnest(['part_thermosensible', 'thermosensibilite_totale_kWh_DJU',
                      'conso_usages_thermosensibles_MWh', 'conso_usages_non_thermosensibles_MWh']) AS y_name),
pts AS (
    SELECT x_name, y_name,
           CASE x_name WHEN 'temperature_moyenne' THEN temperature_moyenne ELSE ensoleillement_moyen END AS x,
           CASE y_name WHEN 'part_thermosensible' THEN part_thermosensible
                       WHEN 'thermosensibilite_totale_kWh_DJU' THEN thermosensibilite_totale_kWh_DJU
                       WHEN 'conso_usages_thermosensibles_MWh' THEN conso_usages_thermosensibles_MWh
                       ELSE conso_usages_non_thermosensibles_MWh END AS y
    FROM j, xs, ys
),
fit AS (
    SELECT x_name, y_name, count(*) AS n, min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
    FROM pts WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2
)
SELECT xs.x_name, ys.y_name,
       CASE WHEN n >= 2 AND xmin < xmax THEN slope END AS slope,
       CASE WHEN n >= 2 AND xmin < xmax THEN intercept END AS intercept,
       CASE WHEN n >= 2 AND xmin < xmax THEN (CASE WHEN ymin = ymax THEN 0.0 ELSE r2 END) END AS r2,
       coalesce(n, 0) AS n
FROM xs CROSS JOIN ys LEFT JOIN fit ON fit.x_name = xs.x_name AND fit.y_name = ys.y_name
