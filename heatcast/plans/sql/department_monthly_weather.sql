WITH att AS (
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
days AS (
    SELECT departement, code_insee, annee,
           unnest(body.daily.time) AS d, unnest(body.daily.temperature_2m_mean) AS t,
           unnest(body.daily.sunshine_duration) AS s
    FROM counted
),
sums AS (
    SELECT departement, code_insee, annee, CAST(date_trunc('month', TRY_CAST(d AS DATE)) AS DATE) AS date,
           sum(CAST(round(t * 1000000) AS HUGEINT)) AS ts, count(t) AS tn,
           sum(CAST(round(s * 1000000) AS HUGEINT)) AS ss, count(s) AS sn
    FROM days WHERE TRY_CAST(d AS DATE) IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
q AS (
    SELECT *,
           CASE WHEN tn > 0 THEN CAST(floor(ts / (tn * 10000.0)) AS HUGEINT) END AS tq,
           CASE WHEN sn > 0 THEN CAST(floor(ss / (sn * 10000.0)) AS HUGEINT) END AS sq
    FROM sums
),
monthly AS (
    SELECT departement, code_insee, annee, date, ts, ss,
           tq + CASE WHEN 2 * (ts - tq * tn * 10000) > tn * 10000 THEN 1
                     WHEN 2 * (ts - tq * tn * 10000) < tn * 10000 THEN 0
                     ELSE abs(tq % 2) END AS tk,
           sq + CASE WHEN 2 * (ss - sq * sn * 10000) > sn * 10000 THEN 1
                     WHEN 2 * (ss - sq * sn * 10000) < sn * 10000 THEN 0
                     ELSE abs(sq % 2) END AS sk
    FROM q
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY departement ORDER BY population DESC, pos ASC) AS rn
    FROM communes WHERE population IS NOT NULL
),
win AS (SELECT * FROM ranked WHERE rn = 1),
stations AS (
    SELECT departement, code AS code_insee, nom, centre.coordinates[2] AS lat, centre.coordinates[1] AS lon
    FROM win WHERE centre IS NOT NULL AND len(centre.coordinates) = 2
)
SELECT m.date, s.departement, m.tk / 100.0 AS temperature, m.sk / 100.0 AS ensoleillement
FROM monthly m JOIN stations s ON s.code_insee = m.code_insee
