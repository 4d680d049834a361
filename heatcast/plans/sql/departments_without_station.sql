WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY departement ORDER BY population DESC, pos ASC) AS rn
    FROM communes WHERE population IS NOT NULL
),
win AS (SELECT * FROM ranked WHERE rn = 1),
stations AS (
    SELECT departement, code AS code_insee, nom, centre.coordinates[2] AS lat, centre.coordinates[1] AS lon
    FROM win WHERE centre IS NOT NULL AND len(centre.coordinates) = 2
),
deps AS (SELECT DISTINCT departement FROM communes)
SELECT d.departement,
       CASE WHEN w.departement IS NULL THEN 'no_population' ELSE 'no_coordinates' END AS cause
FROM deps d LEFT JOIN win w ON w.departement = d.departement
WHERE w.departement IS NULL OR w.centre IS NULL OR coalesce(len(w.centre.coordinates), 0) <> 2
