SELECT departement, pos, code AS code_insee, nom, population,
       CASE WHEN coalesce(len(centre.coordinates), 0) = 2 THEN centre.coordinates[1] END AS lon,
       CASE WHEN coalesce(len(centre.coordinates), 0) = 2 THEN centre.coordinates[2] END AS lat
FROM communes
