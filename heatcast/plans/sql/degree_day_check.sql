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
att AS (
    SELECT DISTINCT ON (fetch_id) * FROM meteo_reponses ORDER BY fetch_id
),
checked AS (
    SELECT *, CASE WHEN body IS NULL THEN 'no_body'
                WHEN body.daily IS NULL THEN 'no_daily'
                WHEN body.daily.temperature_2m_mean IS NULL OR len(body.daily.temperature_2m_mean) = 0
                    THEN 'no_temperature'
                WHEN len(list_filter(body.daily.temperature_2m_mean, lambda x: x IS NOT NULL)) = 0
                    THEN 'all_null_temperature'
                WHEN body.daily.time IS NULL OR body.daily.sunshine_duration IS NULL
                     OR len(body.daily.time) <> len(body.daily.temperature_2m_mean)
                     OR len(body.daily.sunshine_duration) <> len(body.daily.temperature_2m_mean)
                    THEN 'unequal_lengths'
           END AS reason FROM att
),
counted AS (
    SELECT * FROM checked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY code_insee, annee ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY departement ORDER BY population DESC, pos ASC) AS rn
    FROM communes WHERE population IS NOT NULL
),
win AS (SELECT * FROM ranked WHERE rn = 1),
stations AS (
    SELECT departement, code AS code_insee, nom, centre.coordinates[2] AS lat, centre.coordinates[1] AS lon
    FROM win WHERE centre IS NOT NULL AND len(centre.coordinates) = 2
),
days AS (
    SELECT code_insee, annee, unnest(body.daily.time) AS d, unnest(body.daily.temperature_2m_mean) AS t FROM counted
),
months AS (
    SELECT s.departement, annee, month(TRY_CAST(d AS DATE)) AS mois,
           greatest(0.0, any_value(coalesce(h.seuil, 16.0)) - avg(t)) AS of_mean,
           avg(greatest(0.0, coalesce(h.seuil, 16.0) - t)) AS of_days
    FROM days JOIN stations s USING (code_insee) LEFT JOIN seuils_chauffage h ON h.departement = s.departement
    WHERE t IS NOT NULL AND year(TRY_CAST(d AS DATE)) = annee
    GROUP BY 1, 2, 3
),
years AS (
    SELECT departement, annee, sum(of_mean * day(last_day(make_date(annee, mois, 1)))) AS dju_mensuel, sum(of_days * day(last_day(make_date(annee, mois, 1)))) AS dju_quotidien
    FROM months GROUP BY departement, annee HAVING count(*) = 12
)
SELECT departement, annee, dju_mensuel, dju_quotidien,
       (SELECT avg(dju_a_tr) FROM clean c WHERE c.code_departement = y.departement AND c.annee = y.annee) AS dju_publie,
       CAST(round_even(CASE WHEN m.a_s IS NOT NULL THEN greatest(0.0, m.a_s * annee + m.b_s) END
                       * (dju_quotidien - dju_mensuel) / 1000.0, 0) AS BIGINT) AS ecart_MWh
FROM years y LEFT JOIN models m ON m.code_departement = y.departement
