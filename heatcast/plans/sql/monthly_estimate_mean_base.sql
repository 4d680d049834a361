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
normals AS (
    SELECT CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END AS departement,
           CAST(month(date) AS INTEGER) AS mois,
           avg(temperature) AS normal,
           count(DISTINCT date) AS nb_dates
    FROM meteo_mensuelle GROUP BY 1, 2
),
base AS (
    SELECT code_departement, avg(conso_usages_non_thermosensibles_MWh) / 12.0 AS b
    FROM clean WHERE conso_usages_non_thermosensibles_MWh IS NOT NULL GROUP BY 1
),
sens AS (
    SELECT code_departement, a_slope * 2026 + b_intercept AS s
    FROM trends WHERE mesure = 'thermosensibilite_totale_kWh_DJU'
)
SELECT s.code_departement, n.mois,
       CASE WHEN n.normal IS NULL THEN 0.0
            ELSE s.s * (greatest(0.0, 16.0 - (n.normal + 0.0)) * day(last_day(make_date(2026, n.mois, 1)))) / 1000.0
       END AS conso_thermo,
       b.b AS conso_non_thermo,
       CASE WHEN n.normal IS NULL THEN 0.0
            ELSE s.s * (greatest(0.0, 16.0 - (n.normal + 0.0)) * day(last_day(make_date(2026, n.mois, 1)))) / 1000.0
       END + b.b AS total
FROM sens s JOIN base b ON b.code_departement = s.code_departement
JOIN normals n ON n.departement = s.code_departement
