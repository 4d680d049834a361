WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY departement ORDER BY population DESC, pos ASC) AS rn
    FROM communes WHERE population IS NOT NULL
),
win AS (SELECT * FROM ranked WHERE rn = 1),
stations AS (
    SELECT departement, code AS code_insee, nom, centre.coordinates[2] AS lat, centre.coordinates[1] AS lon
    FROM win WHERE centre IS NOT NULL AND len(centre.coordinates) = 2
)
SELECT departement, code_insee, nom, lat, lon FROM stations
