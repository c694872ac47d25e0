"""SQL text for the same exact formulas, used by the DuckDB statements that
state what each query returns (the ``*_SQL`` constants beside the queries)."""


def half_up(n: str, d: str) -> str:
    """``n / d`` rounded half away from zero, for a positive ``d``."""
    return f"(sign({n}) * ((2 * abs({n}) + ({d})) // (2 * ({d}))))"


def share_bp(national: str = "national_headcount", total: str = "total_headcount") -> str:
    return f"(CASE WHEN {total} > 0 THEN {half_up(f'10000 * {national}', total)} END)"


def bp_pct(bp: str) -> str:
    return f"(CAST({half_up(bp, '10')} AS DOUBLE) / 10)"


def ratio_pct(num: str, den: str, digits: int = 1) -> str:
    scale = 10 ** digits
    return f"(CASE WHEN {den} > 0 THEN CAST({half_up(f'{100 * scale} * ({num})', den)} AS DOUBLE) / {scale} END)"


def threshold_bp(fraction: str) -> str:
    return f"CAST(round({fraction} * 10000) AS BIGINT)"


def ceil_div(n: str, d: str) -> str:
    return f"(CASE WHEN {n} >= 0 THEN ({n} + {d} - 1) // {d} ELSE -((-({n})) // {d}) END)"


def rule_band(national: str, total: str, yellow: str, green: str, high_green: str) -> str:
    """Band of ``national / total`` for thresholds given as fractions."""
    def at_least(bound: str) -> str:
        return f"10000 * {national} >= {bound} * {total}"
    return (f"(CASE WHEN {national} IS NULL OR {total} IS NULL OR {total} <= 0 THEN NULL "
            f"WHEN {at_least('4000')} THEN 'Platinum' "
            f"WHEN {at_least(threshold_bp(high_green))} THEN 'High Green' "
            f"WHEN {at_least(threshold_bp(green))} THEN 'Green' "
            f"WHEN {at_least(threshold_bp(yellow))} THEN 'Yellow' ELSE 'Red' END)")


def valid_counts(prefix: str = "") -> str:
    p = prefix
    return (f"({p}company_id IS NOT NULL AND {p}snapshot_month IS NOT NULL "
            f"AND {p}total_headcount IS NOT NULL AND {p}national_headcount IS NOT NULL "
            f"AND day({p}snapshot_month) = 1 AND {p}total_headcount > 0 "
            f"AND {p}national_headcount >= 0 AND {p}national_headcount <= {p}total_headcount)")
