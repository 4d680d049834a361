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
           CAST(month(date) AS INTEGER) AS mois, year(date) AS annee, temperature,
           year(date) BETWEEN 2013 AND 2022 AS inside
    FROM meteo_mensuelle WHERE date IS NOT NULL
),
normals AS (
    SELECT departement, mois, avg(temperature) FILTER (inside) AS normale_periode, avg(temperature) AS normale_totale,
           count(DISTINCT annee) FILTER (inside AND temperature IS NOT NULL) AS nb_annees
    FROM stored GROUP BY departement, mois HAVING bool_or(inside)
)
SELECT n.*, CAST(round_even(greatest(0.0, m.a_s * 2026 + m.b_s) * day(last_day(make_date(2026, mois, 1))) / 1000.0
                            * (CASE WHEN normale_periode < s.seuil THEN s.seuil - normale_periode
                                    WHEN normale_periode IS NOT NULL THEN 0 END
                               - CASE WHEN normale_totale < s.seuil THEN s.seuil - normale_totale ELSE 0 END), 0) AS BIGINT) AS effet_MWh
FROM normals n LEFT JOIN models m ON m.code_departement = n.departement
LEFT JOIN seuils_chauffage t ON t.departement = n.departement, LATERAL (SELECT coalesce(t.seuil, 16.0) AS seuil) s
