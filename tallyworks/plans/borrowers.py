"""Loan applications: data quality checks, cleaning and loan purpose categorization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numeric import or_zero, round_half_even, truncate_to_long
from tallyworks.operators import aggregates, cleaning, lemmas
from tallyworks.operators.cleaning import ImputationRule
from tallyworks.operators.quality import check_rules
from tallyworks.operators.reshape import aggregate_cases
from tallyworks.sources.tables import inline_table, load_table

MAX_CHILDREN = 5
ADULT_AGE = 18
GENDERS = ("F", "M")
MIXED_CASE_COLUMNS = ("education", "family_status")
CATEGORICAL_COLUMNS = (
    "children",
    "education",
    "family_status",
    "gender",
    "income_type",
    "debt",
    "purpose",
)

# Loan purpose categories: housing, car, education, wedding and real estate.
PURPOSE_KEYWORDS = ("жилье", "автомобиль", "образование", "свадьба", "недвижимость")

# Maps inflected forms of the keywords to their lemmas.
LEXICON = [
    ("жилья", "жилье"),
    ("жильё", "жилье"),
    ("автомобиля", "автомобиль"),
    ("образования", "образование"),
    ("свадьбу", "свадьба"),
    ("свадьбы", "свадьба"),
    ("недвижимости", "недвижимость"),
]
LEXICON_SCHEMA = "form string, lemma string"


def create_lexicon_table(spark: SparkSession) -> DataFrame:
    """Return the built-in lexicon. Any table with the same schema can be used instead."""
    return inline_table(spark, LEXICON, LEXICON_SCHEMA)


def clean_applications(applications: DataFrame) -> DataFrame:
    """Normalize labels, impute sentinel and missing values, and deduplicate the result."""
    normalized = (
        cleaning.lowercase_columns(applications, MIXED_CASE_COLUMNS)
        .withColumn("days_employed", _tenure())
        .withColumn("total_income", round_half_even("total_income", 2))
    )
    imputed = cleaning.impute_statistic(normalized, _build_imputation_rules())
    return cleaning.deduplicate(
        cleaning.replace_values(imputed, "children", {-1: 0}), "row_no"
    )


def count_replaced_values(applications: DataFrame) -> DataFrame:
    """Count the raw values that :func:`clean_applications` replaces in each column."""
    conditions = {
        name: rule.invalid for name, rule in _build_imputation_rules().items()
    }
    conditions["children"] |= F.col("children") == -1
    conditions["days_employed"] = ~_tenure().eqNullSafe(F.col("days_employed"))
    conditions |= {name: F.lower(name) != F.col(name) for name in MIXED_CASE_COLUMNS}
    cases = {
        name: {"repaired": F.count_if(is_replaced)}
        for name, is_replaced in conditions.items()
    }
    return aggregate_cases(applications, "column_name", cases)


def categorize_purposes(applications: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the ``lemmas`` of each loan purpose and its first matching keyword as ``category``."""
    return lemmas.categorize_by_keyword(
        applications, "purpose", PURPOSE_KEYWORDS, lexicon
    )


def repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned columns and occurrence count of each deduplicated application."""
    return clean_applications(_load_applications(spark, data_dir)).select(
        "row_no",
        "children",
        "days_employed",
        "dob_years",
        "education",
        "family_status",
        "gender",
        "total_income",
        "copies",
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw applications that violate each validation rule."""
    rules = {
        "children_range": F.col("children").between(0, MAX_CHILDREN),
        "adult": F.col("dob_years") >= ADULT_AGE,
        "gender_known": F.col("gender").isin(*GENDERS),
        "debt_flag": F.col("debt").isin(0, 1),
        "income_sign": F.col("total_income") >= 0,
        "tenure_sign": F.col("days_employed") >= 0,
        "tenure_within_life": F.abs("days_employed") <= F.col("dob_years") * 366.0,
    }
    return check_rules(_load_applications(spark, data_dir), rules)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw categorical values by frequency to expose sentinels and inconsistent labels."""
    return aggregates.value_counts(
        _load_applications(spark, data_dir), CATEGORICAL_COLUMNS
    )


def purpose_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each loan purpose and categorize it by its first matching keyword."""
    applications = _load_applications(spark, data_dir)
    return categorize_purposes(applications, create_lexicon_table(spark)).select(
        "row_no",
        F.array_join("lemmas", " ").alias("lemmas"),
        F.size("lemmas").alias("n_lemmas"),
        "category",
    )


def purpose_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary of loan purpose lemmas, used to choose category keywords."""
    applications = _load_applications(spark, data_dir)
    vocabulary = lemmas.build_vocabulary(
        applications, "row_no", "purpose", create_lexicon_table(spark)
    )
    return vocabulary.withColumnRenamed("first_key", "first_row_no")


def _load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "borrowers")


def _tenure() -> Column:
    return truncate_to_long(F.abs(or_zero("days_employed")))


def _build_imputation_rules() -> dict[str, ImputationRule]:
    """Return imputation rules for the sentinels the application form uses for missing answers."""
    children = F.col("children")
    age = F.col("dob_years")
    gender = F.col("gender")
    income = F.col("total_income")
    return {
        "children": ImputationRule(
            "median", children == 20, children.between(0, MAX_CHILDREN)
        ),
        "dob_years": ImputationRule("median", age == 0, age > 0),
        "gender": ImputationRule("mode", gender == "XNA", gender.isin(*GENDERS)),
        "total_income": ImputationRule("mean", or_zero(income) == 0, income > 0),
    }
