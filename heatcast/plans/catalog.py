"""Every named job with its output schema, for discovery and checks.

The schema strings are the columns each job promises, in order.
"""

from __future__ import annotations

from heatcast.plans import consumption_jobs as cj
from heatcast.plans import forecast_jobs as fj
from heatcast.plans import ingestion_jobs as ij
from heatcast.plans import streaming_jobs as sj
from heatcast.plans import weather_jobs as wj

CLEAN = ("annee int, code_departement string, part_thermosensible double, "
         "thermosensibilite_totale_kWh_DJU double, conso_usages_thermosensibles_MWh double, "
         "conso_usages_non_thermosensibles_MWh double, dju_a_tr double")

JOBS = {
    "consumption_clean": (cj.consumption_clean, CLEAN),
    "consumption_csv_export": (cj.consumption_csv_export, CLEAN),
    "consumption_refresh": (cj.consumption_refresh,
                            "code_departement string, a_slope_thermosensibility double, "
                            "b_intercept_thermosensibility double, r2_thermosensibility double, "
                            "n_thermosensibility bigint, a_slope_non_thermosensible double, "
                            "b_intercept_non_thermosensible double, r2_non_thermosensible double, "
                            "n_non_thermosensible bigint"),
    "department_trends": (cj.department_trends, "code_departement string, mesure string, a_slope double, "
                                                "b_intercept double, r2 double, n bigint"),
    "annual_consumption_twh": (cj.annual_consumption_twh, "annee int, conso_totale_TWh double"),
    "consumption_row_totals": (cj.consumption_row_totals,
                               "annee int, code_departement string, conso_totale_MWh double"),
    "extreme_trends": (cj.extreme_trends, "code_departement string, rang string, a_slope double"),
    "trends_ranked": (cj.trends_ranked, "position int, code_departement string, a_slope double, r2 double"),
    "trend_line_series": (cj.trend_line_series, "code_departement string, mesure string, annee int, "
                                                "ajuste double, observe double"),
    "department_history": (cj.department_history, "annee int, Type string, MWh double"),
    "mean_base_load": (cj.mean_base_load, "code_departement string, base_mensuelle_MWh double"),
    "mean_heating_share": (cj.mean_heating_share, "part_moyenne double"),
    "metric_bounds": (cj.metric_bounds, "borne_min double, borne_max double, borne_min_large double, "
                                        "borne_max_large double"),
    "preview_rows": (cj.preview_rows, CLEAN),
    "weather_by_month_department": (wj.weather_by_month_department,
                                    "annee int, mois int, departement string, temperature_moyenne double, "
                                    "ensoleillement_moyen double"),
    "national_monthly_temperature": (wj.national_monthly_temperature,
                                     "annee int, mois int, temperature_moyenne double"),
    "weather_by_date_department": (wj.weather_by_date_department,
                                   "date date, departement string, temperature_moyenne double, "
                                   "ensoleillement_moyen double, annee int, mois int"),
    "department_vs_national_series": (wj.department_vs_national_series,
                                      "date date, valeur_departement double, moyenne_nationale double"),
    "national_annual_temperature": (wj.national_annual_temperature, "annee int, temperature_moyenne double"),
    "annual_weather_by_department": (wj.annual_weather_by_department,
                                     "annee int, departement string, temperature_moyenne double, "
                                     "ensoleillement_moyen double"),
    "monthly_climatology": (wj.monthly_climatology,
                            "departement string, mois int, temperature_normale double, nb_dates bigint"),
    "year_comparison": (wj.year_comparison,
                        "annee int, mois int, mois_label string, temperature_moyenne double"),
    "weather_map_by_month": (wj.weather_map_by_month,
                             "annee int, mois int, departement string, nom string, valeur double, "
                             "valeur_min double, valeur_max double"),
    "weather_with_department_names": (wj.weather_with_department_names,
                                      "date date, departement string, code_insee string, temperature double, "
                                      "ensoleillement double, nom string"),
    "department_weather_window": (wj.department_weather_window,
                                  "date date, code_insee string, temperature double, ensoleillement double"),
    "weather_consumption_join": (wj.weather_consumption_join,
                                 CLEAN + ", temperature_moyenne double, ensoleillement_moyen double"),
    "weather_consumption_regression": (wj.weather_consumption_regression,
                                       "x_name string, y_name string, slope double, intercept double, "
                                       "r2 double, n bigint"),
    "weather_consumption_fitted_points": (wj.weather_consumption_fitted_points,
                                          "code_departement string, x double, y double, y_ajuste double"),
    "project_sensitivity": (fj.project_sensitivity,
                            "code_departement string, sensibilite_kWh_DJU double, r2_thermosensibility double"),
    "heating_degree_days": (fj.heating_degree_days, "departement string, mois int, seuil double, "
                                                    "temperature_corrigee double, dju double"),
    "monthly_estimate": (fj.monthly_estimate, "code_departement string, mois int, total_brut double, "
                                              "conso_thermo bigint, conso_non_thermo bigint, total bigint, "
                                              "temp_corrigee double, seuil double"),
    "monthly_profile_observed_days": (fj.monthly_profile_observed_days,
                                      "code_departement string, mois int, jours bigint, conso_thermo bigint, "
                                      "conso_non_thermo bigint, total bigint"),
    "annual_forecast": (fj.annual_forecast, "code_departement string, conso_totale_MWh double"),
    "national_forecast_twh": (fj.national_forecast_twh, "annee int, decalage double, conso_totale_TWh double"),
    "forecast_scenario_grid": (fj.forecast_scenario_grid, "annee int, decalage double, conso_totale_TWh double"),
    "department_forecast_grid": (fj.department_forecast_grid,
                                 "code_departement string, decalage double, conso_totale_MWh double"),
    "forecast_coverage_report": (fj.forecast_coverage_report,
                                 "code_departement string, has_model boolean, months_with_weather int, "
                                 "statut string"),
    "forecast_gaps": (fj.forecast_gaps, "code_departement string, mois int"),
    "forecast_backtest": (fj.forecast_backtest,
                          "code_departement string, annee int, prevu_MWh double, observe_MWh double, "
                          "ecart_MWh double, ecart_relatif double"),
    "forecast_map": (fj.forecast_map, "code string, nom string, conso_totale_MWh double, libelle string"),
    "monthly_estimate_mean_base": (fj.monthly_estimate_mean_base,
                                   "code_departement string, mois int, conso_thermo double, "
                                   "conso_non_thermo double, total double"),
    "monthly_estimate_prorated": (fj.monthly_estimate_prorated,
                                  "annee int, code_departement string, mois int, conso_thermo double, "
                                  "conso_non_thermo double, total double"),
    "department_drilldown": (fj.department_drilldown, "mois int, Type string, MWh double"),
    "payload_validation": (ij.payload_validation, "fetch_id bigint, departement string, code_insee string, "
                                                  "annee int, valid boolean, reason string"),
    "daily_weather_rows": (ij.daily_weather_rows, "departement string, code_insee string, date date, "
                                                  "temperature double, ensoleillement double"),
    "station_monthly_weather": (ij.station_monthly_weather, "departement string, code_insee string, date date, "
                                                            "temperature double, ensoleillement double"),
    "department_monthly_weather": (ij.department_monthly_weather,
                                   "date date, departement string, temperature double, ensoleillement double"),
    "missing_departments": (ij.missing_departments, "departement string"),
    "departments_without_station": (ij.departments_without_station, "departement string, cause string"),
    "communes_flat": (ij.communes_flat, "departement string, pos bigint, code_insee string, nom string, "
                                        "population bigint, lon double, lat double"),
    "station_selection": (ij.station_selection,
                          "departement string, code_insee string, nom string, lat double, lon double"),
    "weather_fetch_requests": (ij.weather_fetch_requests,
                               "departement string, code_insee string, latitude double, longitude double, "
                               "start_date string, end_date string, daily string, timezone string"),
    "fetch_outcome_report": (ij.fetch_outcome_report,
                             "departement string, code_insee string, annee int, attempts bigint, "
                             "valid_responses bigint, ok boolean, first_valid_at timestamp, "
                             "last_valid_at timestamp, last_error string"),
    "landing_distinct_counts_approx": (ij.landing_distinct_counts_approx, "colonne string, estimation double"),
    "monthly_files_export": (ij.monthly_files_export,
                             "ym string, date string, departement string, code_insee string, "
                             "temperature string, ensoleillement string"),
    "distinct_values": (ij.distinct_values, "colonne string, valeur string"),
    "distinct_count": (ij.distinct_count, "colonne string, nb_distinct bigint"),
    "profile_columns": (ij.profile_columns, "colonne string, nb_lignes bigint, nb_colonnes int, non_nuls bigint"),
    "station_year_completeness": (ij.station_year_completeness,
                                  "departement string, code_insee string, annee int, jours bigint, "
                                  "jours_temperature bigint, plus_longue_lacune bigint"),
    "stored_weather_conflicts": (wj.stored_weather_conflicts,
                                 "departement string, code_insee string, date date, nb_lignes bigint, "
                                 "nb_valeurs bigint, temperature_min double, temperature_max double, "
                                 "temperature_derniere double, dernier_chargement timestamp"),
    "payload_reject_stream": (sj.payload_reject_stream, "departement string, reason string, rejets bigint"),
    "weather_payload_stream": (sj.weather_payload_stream, "departement string, code_insee string, date date, "
                                                          "temperature double, ensoleillement double"),
    "stored_weather_repair": (wj.stored_weather_repair, "date date, departement string, code_insee string, "
                                                        "temperature double, ensoleillement double, ym string, "
                                                        "loaded_at timestamp"),
    "department_series_export": (wj.department_series_export,
                                 "departement string, indicateur string, date date, valeur double"),
    "weather_effect_by_year": (fj.weather_effect_by_year,
                               "code_departement string, annee int, conso_meteo_reelle_MWh double, "
                               "conso_meteo_normale_MWh double, effet_meteo_MWh double"),
    "normals_by_period": (fj.normals_by_period, "departement string, mois int, normale_periode double, "
                                                "normale_totale double, nb_annees bigint, effet_MWh bigint"),
    "degree_day_check": (fj.degree_day_check, "departement string, annee int, dju_mensuel double, "
                                              "dju_quotidien double, dju_publie double, ecart_MWh bigint"),
    "heating_threshold_calibration": (fj.heating_threshold_calibration,
                                      "code_departement string, nb_lignes bigint, seuil_actuel double, "
                                      "seuil_estime double, erreur_actuelle_MWh double, erreur_estimee_MWh double"),
}
