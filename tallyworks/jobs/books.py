"""Bookstore catalogue and reader feedback report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators import feedback
from tallyworks.operators.reshape import union_labelled
from tallyworks.sources.stored import publish_all
from tallyworks.sources.tables import get_table_path

# Keys other than book_id may be numeric or alphanumeric, so they are compared as strings.
BOOKSTORE_SCHEMAS = {
    "books": """
        book_id bigint, author_id string, title string, num_pages bigint, publication_date date,
        publisher_id string
    """,
    "authors": "author_id string, author string",
    "publishers": "publisher_id string, publisher string",
    "ratings": "book_id bigint, username string, rating int",
    "reviews": "book_id bigint, username string",
}

# Thresholds that define recent books, brochures and high rating counts.
RECENT_CUTOFF_DATE = date(2000, 1, 1)
BROCHURE_PAGE_THRESHOLD = 50
RATING_COUNT_THRESHOLD = 50


def bookstore_report(
    spark: SparkSession, tables_dir: str, output_dir: str
) -> DataFrame:
    """Report the recent book count, top publisher, top author and power-user review activity.

    ``tables_dir`` contains the five Parquet tables, which are cast to their declared schemas.
    Publishes ``book_feedback`` and ``answers``, and returns the latter.
    """
    books, authors, publishers, ratings, reviews = (
        spark.read.parquet(get_table_path(tables_dir, name)).to(
            StructType.fromDDL(schema)
        )
        for name, schema in BOOKSTORE_SCHEMAS.items()
    )
    answers = {
        "recent_books": feedback.count_books_published_after(books, RECENT_CUTOFF_DATE),
        "top_publisher": feedback.top_publisher(
            books, publishers, BROCHURE_PAGE_THRESHOLD
        ),
        "top_author": feedback.top_author(
            books, ratings, authors, RATING_COUNT_THRESHOLD
        ),
        "power_user_reviews": feedback.power_user_reviews(
            ratings, reviews, RATING_COUNT_THRESHOLD
        ),
    }
    outputs = {
        "book_feedback": lambda: feedback.aggregate_book_feedback(
            books, ratings, reviews
        ),
        "answers": union_labelled(answers, "question").select(
            "question", "winner", F.col("answer").cast("double")
        ),
    }
    return publish_all(spark, outputs, output_dir)["answers"]
