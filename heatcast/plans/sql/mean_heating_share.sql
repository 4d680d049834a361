SELECT avg(TRY_CAST(part_thermosensible AS DOUBLE)) AS part_moyenne FROM conso_departements
