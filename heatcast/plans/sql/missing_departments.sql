WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY departement ORDER BY population DESC, pos ASC) AS rn
    FROM communes WHERE population IS NOT NULL
),
win AS (SELECT * FROM ranked WHERE rn = 1),
stations AS (
    SELECT departement, code AS code_insee, nom, centre.coordinates[2] AS lat, centre.coordinates[1] AS lon
    FROM win WHERE centre IS NOT NULL AND len(centre.coordinates) = 2
),
att AS (
    SELECT DISTINCT ON (fetch_id) * FROM meteo_reponses ORDER BY fetch_id
),
ok AS (SELECT DISTINCT code_insee FROM att WHERE annee = 2025 AND (CASE WHEN body IS NULL THEN 'no_body'
                WHEN body.daily IS NULL THEN 'no_daily'
                WHEN body.daily.temperature_2m_mean IS NULL OR len(body.daily.temperature_2m_mean) = 0
                    THEN 'no_temperature'
                WHEN len(list_filter(body.daily.temperature_2m_mean, lambda x: x IS NOT NULL)) = 0
                    THEN 'all_null_temperature'
                WHEN body.daily.time IS NULL OR body.daily.sunshine_duration IS NULL
                     OR len(body.daily.time) <> len(body.daily.temperature_2m_mean)
                     OR len(body.daily.sunshine_duration) <> len(body.daily.temperature_2m_mean)
                    THEN 'unequal_lengths'
           END) IS NULL)
SELECT s.departement FROM stations s WHERE s.code_insee NOT IN (SELECT code_insee FROM ok)
