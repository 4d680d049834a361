SELECT 'annee' AS colonne, count(*) AS nb_lignes, 15 AS nb_colonnes, count(annee) AS non_nuls FROM conso_departements
UNION ALL SELECT 'nom_departement' AS colonne, count(*) AS nb_lignes, 15 AS nb_colonnes, count(nom_departement) AS non_nuls FROM conso_departements
UNION ALL SELECT 'code_departement' AS colonne, count(*) AS nb_lignes, 15 AS nb_colonnes, count(code_departement) AS non_nuls FROM conso_departements
UNION ALL SELECT 'grand_secteur' AS colonne, count(*) AS nb_lignes, 15 AS nb_colonnes, count(grand_secteur) AS non_nuls FROM conso_departements
UNION ALL SELECT 'categorie_consommation' AS colonne, count(*) AS nb_lignes, 15 AS nb_colonnes, count(categorie_consommation) AS non_nuls FROM conso_departements
UNION ALL SELECT 'conso_totale' AS colonne, count(*) AS nb_lignes, 15 AS nb_colonnes, count(conso_totale) AS non_nuls FROM conso_departements
UNION ALL SELECT 'part_thermosensible' AS colonne, count(*) AS nb_lignes, 15 AS nb_colonnes, count(part_thermosensible) AS non_nuls FROM conso_departements
UNION ALL SELECT 'thermosensibilite_totale' AS colonne, count(*) AS nb_lignes, 15 AS nb_colonnes, count(thermosensibilite_totale) AS non_nuls FROM conso_departements
UNION ALL SELECT 'nombre_habitants' AS colonne, count(*) AS nb_lignes, 15 AS nb_colonnes, count(nombre_habitants) AS non_nuls FROM conso_departements
UNION ALL SELECT 'conso_thermosensible' AS colonne, count(*) AS nb_lignes, 15 AS nb_colonnes, count(conso_thermosensible) AS non_nuls FROM conso_departements
UNION ALL SELECT 'conso_non_thermosensible' AS colonne, count(*) AS nb_lignes, 15 AS nb_colonnes, count(conso_non_thermosensible) AS non_nuls FROM conso_departements
UNION ALL SELECT 'thermosensibilite_moyenne' AS colonne, count(*) AS nb_lignes, 15 AS nb_colonnes, count(thermosensibilite_moyenne) AS non_nuls FROM conso_departements
UNION ALL SELECT 'taux_chauffage_electrique' AS colonne, count(*) AS nb_lignes, 15 AS nb_colonnes, count(taux_chauffage_electrique) AS non_nuls FROM conso_departements
UNION ALL SELECT 'dju_a_tr' AS colonne, count(*) AS nb_lignes, 15 AS nb_colonnes, count(dju_a_tr) AS non_nuls FROM conso_departements
UNION ALL SELECT 'conso_thermosensible_corrigee' AS colonne, count(*) AS nb_lignes, 15 AS nb_colonnes, count(conso_thermosensible_corrigee) AS non_nuls FROM conso_departements
