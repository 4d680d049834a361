WITH stored AS (
    SELECT CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END AS departement,
           date, CAST(round(temperature * 100) AS BIGINT) AS t, CAST(round(ensoleillement * 100) AS BIGINT) AS s
    FROM meteo_mensuelle
),
long AS (
    SELECT departement, 'temperature_moyenne' AS indicateur, date, t AS v FROM stored
    UNION ALL
    SELECT departement, 'ensoleillement_moyen', date, s FROM stored
)
SELECT departement, indicateur, date,
       sign(sum(v)) * ((2 * abs(sum(v)) + count(v)) // (2 * count(v))) / 100.0 AS valeur
FROM long GROUP BY departement, indicateur, date
