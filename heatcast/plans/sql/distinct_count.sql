SELECT 'annee' AS colonne, count(DISTINCT annee) + max(CASE WHEN annee IS NULL THEN 1 ELSE 0 END) AS nb_distinct FROM conso_departements
UNION ALL SELECT 'nom_departement' AS colonne, count(DISTINCT nom_departement) + max(CASE WHEN nom_departement IS NULL THEN 1 ELSE 0 END) AS nb_distinct FROM conso_departements
UNION ALL SELECT 'code_departement' AS colonne, count(DISTINCT code_departement) + max(CASE WHEN code_departement IS NULL THEN 1 ELSE 0 END) AS nb_distinct FROM conso_departements
UNION ALL SELECT 'grand_secteur' AS colonne, count(DISTINCT grand_secteur) + max(CASE WHEN grand_secteur IS NULL THEN 1 ELSE 0 END) AS nb_distinct FROM conso_departements
UNION ALL SELECT 'categorie_consommation' AS colonne, count(DISTINCT categorie_consommation) + max(CASE WHEN categorie_consommation IS NULL THEN 1 ELSE 0 END) AS nb_distinct FROM conso_departements
UNION ALL SELECT 'conso_totale' AS colonne, count(DISTINCT conso_totale) + max(CASE WHEN conso_totale IS NULL THEN 1 ELSE 0 END) AS nb_distinct FROM conso_departements
UNION ALL SELECT 'part_thermosensible' AS colonne, count(DISTINCT part_thermosensible) + max(CASE WHEN part_thermosensible IS NULL THEN 1 ELSE 0 END) AS nb_distinct FROM conso_departements
UNION ALL SELECT 'thermosensibilite_totale' AS colonne, count(DISTINCT thermosensibilite_totale) + max(CASE WHEN thermosensibilite_totale IS NULL THEN 1 ELSE 0 END) AS nb_distinct FROM conso_departements
UNION ALL SELECT 'nombre_habitants' AS colonne, count(DISTINCT nombre_habitants) + max(CASE WHEN nombre_habitants IS NULL THEN 1 ELSE 0 END) AS nb_distinct FROM conso_departements
UNION ALL SELECT 'conso_thermosensible' AS colonne, count(DISTINCT conso_thermosensible) + max(CASE WHEN conso_thermosensible IS NULL THEN 1 ELSE 0 END) AS nb_distinct FROM conso_departements
UNION ALL SELECT 'conso_non_thermosensible' AS colonne, count(DISTINCT conso_non_thermosensible) + max(CASE WHEN conso_non_thermosensible IS NULL THEN 1 ELSE 0 END) AS nb_distinct FROM conso_departements
UNION ALL SELECT 'thermosensibilite_moyenne' AS colonne, count(DISTINCT thermosensibilite_moyenne) + max(CASE WHEN thermosensibilite_moyenne IS NULL THEN 1 ELSE 0 END) AS nb_distinct FROM conso_departements
UNION ALL SELECT 'taux_chauffage_electrique' AS colonne, count(DISTINCT taux_chauffage_electrique) + max(CASE WHEN taux_chauffage_electrique IS NULL THEN 1 ELSE 0 END) AS nb_distinct FROM conso_departements
UNION ALL SELECT 'dju_a_tr' AS colonne, count(DISTINCT dju_a_tr) + max(CASE WHEN dju_a_tr IS NULL THEN 1 ELSE 0 END) AS nb_distinct FROM conso_departements
UNION ALL SELECT 'conso_thermosensible_corrigee' AS colonne, count(DISTINCT conso_thermosensible_corrigee) + max(CASE WHEN conso_thermosensible_corrigee IS NULL THEN 1 ELSE 0 END) AS nb_distinct FROM conso_departements
