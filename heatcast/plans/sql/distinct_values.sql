SELECT DISTINCT 'annee' AS colonne, annee AS valeur FROM conso_departements
UNION SELECT DISTINCT 'grand_secteur', grand_secteur FROM conso_departements
UNION SELECT DISTINCT 'categorie_consommation', categorie_consommation FROM conso_departements
