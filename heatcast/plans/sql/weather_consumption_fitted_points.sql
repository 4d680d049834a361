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
    SELECT annee, departement, avg(temperature_moyenne) AS temperature_moyenne
    FROM monthly GROUP BY 1, 2
),
pts AS (
    SELECT c.code_departement, a.temperature_moyenne AS x, c.conso_usages_non_thermosensibles_MWh AS y
    FROM clean c JOIN annual a ON a.annee = c.annee AND a.departement = c.code_departement
    WHERE c.annee = 2019 AND a.temperature_moyenne IS NOT NULL AND c.conso_usages_non_thermosensibles_MWh IS NOT NULL
),
fit AS (
    SELECT CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
    FROM pts
)
SELECT code_departement, x, y, slope * x + intercept AS y_ajuste FROM pts, fit
