"""Loan default rate report by borrower segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.categories import bucketize
from tallyworks.functions.numeric import format_percent, or_zero
from tallyworks.jobs.ingest import parsed_once
from tallyworks.operators.aggregates import compute_target_rate
from tallyworks.operators.cleaning import replace_values
from tallyworks.operators.ordered import with_row_number
from tallyworks.operators.quality import reconcile_counts
from tallyworks.operators.ranking import build_descending_order
from tallyworks.plans import borrowers
from tallyworks.sources import schemas
from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.stored import publish_all

# Impute unknown gender with a fixed value, regardless of the mode in a given export.
GENDER_IMPUTATION_MAP = {"XNA": "F"}

# Lower bounds of the monthly income bands. Each band is labelled with its lower bound.
INCOME_EDGES = (25_000, 50_000, 100_000, 200_000, 500_000, 1_000_000)
FACTOR_COLUMNS = {
    "children": "children",
    "family_status": "family_status",
    "income": "income_band",
    "purpose": "purpose_category",
}


def default_report(
    spark: SparkSession,
    applications_csv: str,
    output_dir: str,
    lexicon_csv: str | None = None,
) -> DataFrame:
    """Compare default rates by number of children, family status, income band and loan purpose.

    Publishes ``applicants``, ``repairs``, ``repeats`` and ``ranked_rates``, and returns the rates.
    ``lexicon_csv`` overrides the built-in lemmatization lexicon.
    """
    if lexicon_csv is None:
        lexicon = borrowers.create_lexicon_table(spark)
    else:
        lexicon = read_csv(spark, lexicon_csv, borrowers.LEXICON_SCHEMA)
    with parsed_once(read_csv(spark, applications_csv, schemas.BORROWERS_SCHEMA)) as (
        raw,
    ):
        outputs = {
            "applicants": lambda: _prepare_applicants(raw, lexicon),
            "repairs": borrowers.count_replaced_values(raw),
        }
        applicants = publish_all(spark, outputs, output_dir)["applicants"]

    rates = compute_target_rate(applicants, FACTOR_COLUMNS, "debt").withColumnsRenamed(
        {"n": "applicants", "positives": "defaults", "percent": "default_pct"}
    )
    outputs = {
        "ranked_rates": lambda: _rank_default_rates(rates),
        "repeats": reconcile_counts(
            applicants, {"raw": F.col("copies"), "distinct": F.lit(1)}
        ),
    }
    return publish_all(spark, outputs, output_dir)["ranked_rates"].select(
        *rates.columns
    )


def _prepare_applicants(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    cleaned = borrowers.clean_applications(
        replace_values(raw, "gender", GENDER_IMPUTATION_MAP)
    )
    band = bucketize(or_zero("total_income"), INCOME_EDGES, (0, *INCOME_EDGES))
    categorized = borrowers.categorize_purposes(
        cleaned.withColumn("income_band", band), lexicon
    )
    return categorized.drop("lemmas").withColumnRenamed("category", "purpose_category")


def _rank_default_rates(rates: DataFrame) -> DataFrame:
    formatted_rates = rates.withColumn(
        "default_rate", format_percent(F.col("default_pct") / 100)
    )
    return with_row_number(
        formatted_rates, ["factor"], build_descending_order("default_pct", "label")
    )
