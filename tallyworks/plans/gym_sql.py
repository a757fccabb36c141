"""DuckDB SQL equivalents of the :mod:`tallyworks.plans.gym` queries, where expressible in SQL."""

from tallyworks.plans import statistics_sql as stats

_CATEGORICAL_FEATURES = """
    gender near_location partner promo_friends phone contract_period group_visits
""".split()
_NUMERIC_FEATURES = """
    age avg_additional_charges_total month_to_end_contract lifetime avg_class_frequency_total
    avg_class_frequency_current_month
""".split()
_FEATURES = _CATEGORICAL_FEATURES + _NUMERIC_FEATURES

NUMERIC_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {stats.NUMERIC_SUMMARY_EXPRS}
    FROM (SELECT {name}::DOUBLE AS v FROM gym_members)
    """ for name in [*_FEATURES, "churn"])

CHURN_PROFILE = f"""
SELECT churn, column_name AS feature, count(v) AS n, avg(v) AS segment_mean,
    max(overall) AS overall_mean
FROM (
    SELECT *, avg(v) OVER (PARTITION BY column_name) AS overall
    FROM ({stats.unpivot_sql("gym_members", _FEATURES)}) WHERE churn IS NOT NULL
)
GROUP BY ALL
"""

CHURN_RATES = f"""
SELECT *, {stats.divide_half_even_sql("(1000 * churned)", "members")} / 10 AS churn_pct
FROM (
    SELECT column_name AS factor, v AS label, count(*) AS members, sum(churn)::BIGINT AS churned
    FROM ({stats.unpivot_sql("gym_members", _CATEGORICAL_FEATURES, "VARCHAR")})
    WHERE churn IN (0, 1) AND v IS NOT NULL GROUP BY ALL
)
"""

FEATURE_HISTOGRAMS = stats.grouped_histograms_sql(
    "gym_members", _NUMERIC_FEATURES, "churn", 10
)

CORRELATION_MATRIX = stats.correlation_matrix_sql("gym_members", [*_FEATURES, "churn"])
