"""Optimizer barriers that make Spark evaluate an expression exactly once per row.

The optimizer inlines projected expressions during predicate pushdown and when collapsing projections. That is expensive
for JSON parsing, regexes or long sums. It never inlines through a generator, so these helpers wrap the expression in a
single-row generator. Only one can be used per select.
"""


def evaluate_once(expr: str) -> str:
    return f"explode(array({expr}))"


def expand_struct_once(struct: str) -> str:
    """Expand the fields of ``struct`` into columns, evaluating it once per row."""
    return f"inline(array({struct}))"
