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
long AS (
    SELECT code_departement, annee, 'thermosensibilite_totale_kWh_DJU' AS mesure,
           thermosensibilite_totale_kWh_DJU AS y FROM clean
    UNION ALL
    SELECT code_departement, annee, 'conso_usages_non_thermosensibles_MWh',
           conso_usages_non_thermosensibles_MWh FROM clean
),
trends AS (
    SELECT code_departement, mesure,
           regr_slope(y, annee) AS a_slope, regr_intercept(y, annee) AS b_intercept,
           CASE WHEN min(y) = max(y) THEN 0.0 ELSE regr_r2(y, annee) END AS r2,
           count(*) AS n
    FROM long WHERE y IS NOT NULL AND annee IS NOT NULL
    GROUP BY code_departement, mesure
    HAVING count(*) >= 2 AND min(annee) < max(annee)
),
models AS (
    SELECT s.code_departement,
           s.a_slope AS a_s, s.b_intercept AS b_s, s.r2 AS r2_s,
           b.a_slope AS a_b, b.b_intercept AS b_b
    FROM trends s JOIN trends b ON s.code_departement = b.code_departement
    WHERE s.mesure = 'thermosensibilite_totale_kWh_DJU' AND b.mesure = 'conso_usages_non_thermosensibles_MWh'
),
normals AS (
    SELECT CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END AS departement,
           CAST(month(date) AS INTEGER) AS mois,
           avg(temperature) AS normal,
           count(DISTINCT date) AS nb_dates
    FROM meteo_mensuelle GROUP BY 1, 2
),
est AS (
    SELECT m.code_departement, n.mois, n.normal, n.nb_dates,
           coalesce(t.seuil, 16.0) AS seuil,
           greatest(0.0, m.a_s * 2026 + m.b_s) AS sens,
           (m.a_b * 2026 + m.b_b) / 12.0 AS base
    FROM models m
    JOIN normals n ON n.departement = m.code_departement
    LEFT JOIN seuils_chauffage t ON t.departement = m.code_departement
),
parts AS (
    SELECT *, day(last_day(make_date(2026, mois, 1))) AS days,
           CASE WHEN normal IS NULL THEN 0.0
                ELSE sens * (greatest(0.0, seuil - (normal + 0.0)) * day(last_day(make_date(2026, mois, 1)))) / 1000.0
           END AS heating
    FROM est
)
SELECT code_departement, round_even(sum(heating + base), 0) + 0.0 AS conso_totale_MWh
FROM parts GROUP BY code_departement HAVING count(*) = 12
