WITH clean AS (
    SELECT TRY_CAST(annee AS INTEGER) AS annee,
           CASE WHEN length(code_departement) < 2 THEN lpad(code_departement, 2, '0')
                ELSE code_departement END AS code_departement,
           TRY_CAST(part_thermosensible AS DOUBLE) AS part_thermosensible,
           TRY_CAST(thermosensibilite_totale AS DOUBLE) AS thermosensibilite_totale_kWh_DJU,
           TRY_CAST(conso_thermosensible AS DOUBLE) AS conso_usages_thermosensibles_MWh,
           TRY_CAST(conso_non_thermosensible AS DOUBLE) AS conso_usages_non_thermosensibles_MWh,
           TRY_CAST(dju_a_tr AS DOUBLE) AS dju_a_tr
    FROM conso_departements
    WHERE TRY_CAST(part_thermosensible AS DOUBLE) IS NOT NULL
),
months AS (
    SELECT CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END AS departement,
           CAST(year(date) AS INTEGER) AS annee, month(date) AS mois, avg(temperature) AS t
    FROM meteo_mensuelle WHERE temperature IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3
),
full_years AS (SELECT departement, annee FROM months GROUP BY ALL HAVING count(*) = 12),
used AS (
    SELECT row_number() OVER () AS ligne, c.code_departement, c.annee, thermosensibilite_totale_kWh_DJU AS sens,
           conso_usages_thermosensibles_MWh AS heating, coalesce(h.seuil, 16.0) AS seuil_actuel
    FROM clean c JOIN full_years f ON f.departement = c.code_departement AND f.annee = c.annee
    LEFT JOIN seuils_chauffage h ON h.departement = c.code_departement
    WHERE sens IS NOT NULL AND heating IS NOT NULL
),
trials AS (
    SELECT *, unnest(list_distinct(list_append([10 + i * 0.5::DOUBLE for i in range(31)], seuil_actuel))) AS seuil FROM used
),
estimates AS (
    SELECT ligne, code_departement, seuil_actuel, seuil, heating,
           sens * sum(greatest(0.0, seuil - t) * day(last_day(make_date(x.annee, mois, 1)))) / 1000.0 AS estimate
    FROM trials x JOIN months m ON m.departement = x.code_departement AND m.annee = x.annee
    GROUP BY ligne, code_departement, seuil_actuel, seuil, heating, sens
),
errors AS (
    SELECT code_departement, seuil_actuel, seuil, count(*) AS nb_lignes, sqrt(avg((estimate - heating) ** 2)) AS erreur
    FROM estimates GROUP BY ALL
),
candidates AS (
    SELECT *, min(erreur) OVER (PARTITION BY code_departement) AS least
    FROM errors WHERE seuil BETWEEN 10 AND 25 AND seuil * 2 = floor(seuil * 2)
),
best AS (
    SELECT * FROM candidates WHERE erreur <= least + 1e-9
    QUALIFY row_number() OVER (PARTITION BY code_departement ORDER BY seuil <> seuil_actuel, seuil) = 1
)
SELECT b.code_departement, b.nb_lignes, b.seuil_actuel, b.seuil AS seuil_estime, e.erreur AS erreur_actuelle_MWh,
       b.erreur AS erreur_estimee_MWh
FROM best b JOIN errors e ON e.code_departement = b.code_departement AND e.seuil = b.seuil_actuel
