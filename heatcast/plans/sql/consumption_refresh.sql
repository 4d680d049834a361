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
)
SELECT s.code_departement,
       s.a_slope AS a_slope_thermosensibility, s.b_intercept AS b_intercept_thermosensibility,
       s.r2 AS r2_thermosensibility, s.n AS n_thermosensibility,
       b.a_slope AS a_slope_non_thermosensible, b.b_intercept AS b_intercept_non_thermosensible,
       b.r2 AS r2_non_thermosensible, b.n AS n_non_thermosensible
FROM trends s JOIN trends b ON s.code_departement = b.code_departement
WHERE s.mesure = 'thermosensibilite_totale_kWh_DJU' AND b.mesure = 'conso_usages_non_thermosensibles_MWh'
