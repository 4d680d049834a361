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
obs AS (
    SELECT code_departement, mesure, annee, avg(y) AS observe
    FROM long WHERE y IS NOT NULL GROUP BY 1, 2, 3
),
first_seen AS (
    SELECT code_departement, mesure, min(annee) AS y0 FROM long WHERE y IS NOT NULL GROUP BY 1, 2
),
yrs AS (
    SELECT t.code_departement, t.mesure, t.a_slope, t.b_intercept,
           unnest(range(CASE WHEN t.mesure = 'thermosensibilite_totale_kWh_DJU' THEN 2017 ELSE f.y0 END, 2026)) AS annee
    FROM trends t JOIN first_seen f ON f.code_departement = t.code_departement AND f.mesure = t.mesure
)
SELECT y.code_departement, y.mesure, CAST(y.annee AS INTEGER) AS annee,
       y.a_slope * y.annee + y.b_intercept AS ajuste, o.observe
FROM yrs y LEFT JOIN obs o ON o.code_departement = y.code_departement AND o.mesure = y.mesure AND o.annee = y.annee
