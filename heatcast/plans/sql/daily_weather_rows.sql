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
)
SELECT departement, code_insee, TRY_CAST(d AS DATE) AS date, t AS temperature, s AS ensoleillement
FROM (SELECT departement, code_insee, unnest(body.daily.time) AS d,
             unnest(body.daily.temperature_2m_mean) AS t, unnest(body.daily.sunshine_duration) AS s
      FROM counted)
