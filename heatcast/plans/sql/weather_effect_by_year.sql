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
stored AS (
    SELECT CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END AS departement,
           CAST(year(date) AS INTEGER) AS annee, CAST(month(date) AS INTEGER) AS mois, temperature
    FROM meteo_mensuelle WHERE date IS NOT NULL AND temperature IS NOT NULL
),
normals AS (SELECT departement, mois, avg(temperature) AS normal FROM stored GROUP BY ALL),
actual AS (SELECT departement, annee, mois, avg(temperature) AS reel FROM stored GROUP BY ALL),
months AS (
    SELECT m.code_departement, a.annee, (m.a_b * annee + m.b_b) / 12.0 AS base,
           greatest(0.0, m.a_s * annee + m.b_s) * day(last_day(make_date(annee, mois, 1))) / 1000.0 AS per_degree,
           greatest(0.0, coalesce(t.seuil, 16.0) - reel) AS cold, greatest(0.0, coalesce(t.seuil, 16.0) - normal) AS usual
    FROM models m JOIN actual a ON a.departement = m.code_departement JOIN normals n USING (departement, mois)
    LEFT JOIN seuils_chauffage t ON t.departement = m.code_departement
),
totals AS (
    SELECT code_departement, annee, round_even(sum(per_degree * cold + base), 0) AS conso_meteo_reelle_MWh,
           round_even(sum(per_degree * usual + base), 0) AS conso_meteo_normale_MWh
    FROM months GROUP BY ALL HAVING count(*) = 12
)
SELECT *, conso_meteo_reelle_MWh - conso_meteo_normale_MWh AS effet_meteo_MWh FROM totals
