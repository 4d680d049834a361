"""Department codes are text: '01'..'19', '2A', '2B', '21'..'95', '971'..'976'."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def pad_code(code: Column | str) -> Column:
    """Left-pad a department code shorter than 2 characters with '0'.

    Longer codes stay whole: ``lpad`` alone would cut '971' to '97'.
    """
    c = F.col(code) if isinstance(code, str) else code
    c = c.cast("string")
    return F.when(F.length(c) < 2, F.lpad(c, 2, "0")).otherwise(c)


def pad_code_sql(expr: str) -> str:
    """The same rule as ``pad_code``, as SQL text over the expression ``expr``."""
    return f"CASE WHEN length({expr}) < 2 THEN lpad({expr}, 2, '0') ELSE CAST({expr} AS STRING) END"


def raw_forms(code: str) -> list[str]:
    """Stored spellings of a padded code: itself, and without the leading zero ('01' -> '1')."""
    forms = [code]
    if len(code) == 2 and code.startswith("0"):
        forms.append(code[1:])
    return forms


def is_department(code: str, column: str = "departement") -> Column:
    """Rows of one department, matched on the stored text so the Parquet reader can skip others."""
    return F.col(column).isin(raw_forms(code)) & (pad_code(column) == code)
