WITH s AS (
    SELECT CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END AS departement,
           code_insee, date, temperature, ensoleillement, loaded_at
    FROM meteo_mensuelle
),
latest AS (
    SELECT code_insee, date, temperature AS temperature_derniere, loaded_at AS dernier_chargement
    FROM s
    QUALIFY row_number() OVER (PARTITION BY code_insee, date
                               ORDER BY loaded_at DESC, temperature DESC NULLS LAST,
                                        ensoleillement DESC NULLS LAST) = 1
),
g AS (
    SELECT code_insee, date, max(departement) AS departement, count(*) AS nb_lignes,
           count(DISTINCT (temperature, ensoleillement)) AS nb_valeurs,
           min(temperature) AS temperature_min, max(temperature) AS temperature_max
    FROM s GROUP BY 1, 2
)
SELECT g.departement, g.code_insee, g.date, g.nb_lignes, g.nb_valeurs, g.temperature_min, g.temperature_max,
       l.temperature_derniere, timezone('UTC', l.dernier_chargement) AS dernier_chargement
FROM g JOIN latest l ON l.code_insee = g.code_insee AND l.date = g.date
WHERE g.nb_valeurs > 1
