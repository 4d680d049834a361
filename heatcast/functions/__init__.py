"""Column expressions shared by the operators: codes, rounding, calendar,
least-squares fits and unit labels.  All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from heatcast.functions.calendar import days_in_month, month_start, month_label
from heatcast.functions.codes import pad_code
from heatcast.functions.fits import fit_aggregates, finish_fit
from heatcast.functions.labels import energy_label
from heatcast.functions.rounding import mean_half_up, round_half_even, round_half_up, round_to_long

__all__ = [
    "days_in_month", "month_start", "month_label", "pad_code", "fit_aggregates",
    "finish_fit", "energy_label", "round_half_even", "round_half_up", "mean_half_up", "round_to_long",
]
