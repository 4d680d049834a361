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
mt AS (
    SELECT CAST(year(date) AS INTEGER) AS annee, CAST(month(date) AS INTEGER) AS mois,
           CASE WHEN length(departement) < 2 THEN lpad(departement, 2, '0') ELSE departement END AS departement,
           sign(sum(CAST(round(temperature * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(temperature * 100) AS BIGINT))) + count(temperature)) // (2 * count(temperature))) / 100.0 AS t
    FROM meteo_mensuelle GROUP BY 1, 2, 3 HAVING avg(temperature) IS NOT NULL
)
SELECT c.annee, c.code_departement, mt.mois,
       c.thermosensibilite_totale_kWh_DJU * (greatest(0.0, 16.0 - mt.t) * day(last_day(make_date(c.annee, mt.mois, 1)))) / 1000.0 AS conso_thermo,
       c.conso_usages_non_thermosensibles_MWh / 365.0 * day(last_day(make_date(c.annee, mt.mois, 1))) AS conso_non_thermo,
       c.thermosensibilite_totale_kWh_DJU * (greatest(0.0, 16.0 - mt.t) * day(last_day(make_date(c.annee, mt.mois, 1)))) / 1000.0
       + c.conso_usages_non_thermosensibles_MWh / 365.0 * day(last_day(make_date(c.annee, mt.mois, 1))) AS total
FROM clean c JOIN mt ON mt.annee = c.annee AND mt.departement = c.code_departement
