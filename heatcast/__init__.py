"""heatcast: household electricity and weather analytics on Spark.

The package turns landed weather-service answers, a stored monthly weather
table and the yearly consumption export into cleaned tables, per-department
trends and heating-degree-day forecasts.  Every operator is a function from
DataFrames to a DataFrame; reading and writing live in ``sources`` and
``sinks``; ``plans`` wires operators into the named jobs; ``streaming`` keeps
results current while responses arrive.
"""

__version__ = "0.1.0"
