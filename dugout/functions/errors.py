"""Forecast error metrics."""

from dugout.functions.numbers import tenth


def regression_metric_exprs(predicted: str, actual: str) -> list[str]:
    """Return aggregate expressions for ``eval_rows``, ``mse`` and ``r2`` over rows with a non-null ``actual``.

    Actuals are rounded to one decimal to match forecasts. If they are all equal, R-squared is 1 for a perfect forecast
    and 0 otherwise. Both metrics are null if there are no predictions.
    """
    actual = tenth(actual)
    mse = f"avg(pow({predicted} - {actual}, 2))"
    return [
        f"count({actual}) AS eval_rows",
        f"{mse} AS mse",
        f"IF(min({actual}) = max({actual}), CAST({mse} = 0 AS DOUBLE), 1 - try_divide({mse}, var_pop({actual}))) AS r2",
    ]
