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
    SELECT departement, code_insee, annee, unnest(body.daily.time) AS d,
           unnest(body.daily.temperature_2m_mean) AS t
    FROM counted
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY code_insee, annee ORDER BY d) AS rn,
              row_number() OVER (PARTITION BY code_insee, annee, t IS NULL ORDER BY d) AS rk
    FROM days
),
gaps AS (
    SELECT code_insee, annee, rn - rk AS run, count(*) AS len
    FROM numbered WHERE t IS NULL GROUP BY 1, 2, 3
)
SELECT c.departement, c.code_insee, c.annee, len(c.body.daily.time) AS jours,
       len(list_filter(c.body.daily.temperature_2m_mean, lambda x: x IS NOT NULL)) AS jours_temperature,
       coalesce((SELECT max(len) FROM gaps g WHERE g.code_insee = c.code_insee AND g.annee = c.annee), 0)
           AS plus_longue_lacune
FROM counted c
