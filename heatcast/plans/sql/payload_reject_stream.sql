WITH att AS (
    SELECT DISTINCT ON (fetch_id) * FROM meteo_reponses ORDER BY fetch_id
),
r AS (SELECT departement, fetch_id, CASE WHEN body IS NULL THEN 'no_body'
                WHEN body.daily IS NULL THEN 'no_daily'
                WHEN body.daily.temperature_2m_mean IS NULL OR len(body.daily.temperature_2m_mean) = 0
                    THEN 'no_temperature'
                WHEN len(list_filter(body.daily.temperature_2m_mean, lambda x: x IS NOT NULL)) = 0
                    THEN 'all_null_temperature'
                WHEN body.daily.time IS NULL OR body.daily.sunshine_duration IS NULL
                     OR len(body.daily.time) <> len(body.daily.temperature_2m_mean)
                     OR len(body.daily.sunshine_duration) <> len(body.daily.temperature_2m_mean)
                    THEN 'unequal_lengths'
           END AS reason FROM att)
SELECT departement, reason, count(*) AS rejets FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
