WITH att AS (
    SELECT DISTINCT ON (fetch_id) * FROM meteo_reponses ORDER BY fetch_id
),
a AS (SELECT *, (CASE WHEN body IS NULL THEN 'no_body'
                WHEN body.daily IS NULL THEN 'no_daily'
                WHEN body.daily.temperature_2m_mean IS NULL OR len(body.daily.temperature_2m_mean) = 0
                    THEN 'no_temperature'
                WHEN len(list_filter(body.daily.temperature_2m_mean, lambda x: x IS NOT NULL)) = 0
                    THEN 'all_null_temperature'
                WHEN body.daily.time IS NULL OR body.daily.sunshine_duration IS NULL
                     OR len(body.daily.time) <> len(body.daily.temperature_2m_mean)
                     OR len(body.daily.sunshine_duration) <> len(body.daily.temperature_2m_mean)
                    THEN 'unequal_lengths'
           END) IS NULL AS valid FROM att),
last_try AS (
    SELECT code_insee, annee, error FROM a
    QUALIFY row_number() OVER (PARTITION BY code_insee, annee ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT max(a.departement) AS departement, a.code_insee, a.annee, count(*) AS attempts,
       count(*) FILTER (WHERE valid) AS valid_responses, count(*) FILTER (WHERE valid) > 0 AS ok,
       timezone('UTC', min(fetched_at) FILTER (WHERE valid)) AS first_valid_at,
       timezone('UTC', max(fetched_at) FILTER (WHERE valid)) AS last_valid_at,
       any_value(l.error) AS last_error
FROM a JOIN last_try l ON l.code_insee = a.code_insee AND l.annee = a.annee
GROUP BY a.code_insee, a.annee
