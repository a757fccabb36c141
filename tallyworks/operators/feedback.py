"""Bookstore analytics over books, ratings and reviews.

Ratings and reviews are pre-aggregated so that bestsellers and power users don't fan out in joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.aggregates import aggregate
from tallyworks.operators.ordered import with_row_number
from tallyworks.operators.ranking import build_descending_order, get_top_k

# Values equal to this many decimals are tied, so summation order doesn't affect the ranking.
TIE_DECIMALS = 9


def aggregate_book_feedback(
    books: DataFrame, ratings: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute review count, rating count and mean rating per book, ranked by review count.

    Only books with both reviews and ratings are included. ``joined_rows`` is the number of rows
    that joining a book's reviews to its ratings would produce.
    """
    review_counts = aggregate(reviews, ["book_id"], {"reviews": F.count("*")})
    feedback = (
        books.select("book_id", "title")
        .join(review_counts, "book_id")
        .join(_aggregate_book_ratings(ratings), "book_id")
        .withColumn("joined_rows", F.col("reviews") * F.col("ratings"))
    )
    return with_row_number(feedback, [], build_descending_order("reviews", "book_id"))


def count_books_published_after(books: DataFrame, cutoff: date) -> DataFrame:
    """Count the books published strictly after ``cutoff``, as ``answer``."""
    return books.filter(F.col("publication_date") > cutoff).agg(
        F.count("*").alias("answer")
    )


def top_publisher(
    books: DataFrame, publishers: DataFrame, page_threshold: int
) -> DataFrame:
    """Return the publisher with the most books as ``winner``, and its book count as ``answer``.

    Only books with more than ``page_threshold`` pages are counted, to exclude brochures.
    """
    eligible_books = books.filter(F.col("num_pages") > page_threshold)
    counts = aggregate(eligible_books, ["publisher_id"], {"answer": F.count("*")})
    return _get_top_candidate(counts.join(publishers, "publisher_id"), "publisher")


def top_author(
    books: DataFrame, ratings: DataFrame, authors: DataFrame, min_ratings: int
) -> DataFrame:
    """Return the top author by mean of per-book mean ratings, among books with enough ratings."""
    book_ratings = _aggregate_book_ratings(ratings).filter(
        F.col("ratings") >= min_ratings
    )
    means = aggregate(
        books.join(book_ratings, "book_id"),
        ["author_id"],
        {"answer": F.avg("mean_rating")},
    )
    return _get_top_candidate(means.join(authors, "author_id"), "author")


def power_user_reviews(
    ratings: DataFrame, reviews: DataFrame, rating_count_threshold: int
) -> DataFrame:
    """Compute the mean review count of power users as ``answer``, ignoring those with no reviews."""
    power_users = aggregate(
        ratings,
        ["username"],
        {"ratings": F.count("rating")},
        having=F.col("ratings") > rating_count_threshold,
    )
    review_counts = aggregate(reviews, ["username"], {"reviews": F.count("*")})
    return power_users.join(review_counts, "username").agg(
        F.avg("reviews").alias("answer")
    )


def _aggregate_book_ratings(ratings: DataFrame) -> DataFrame:
    valid_ratings = ratings.filter(F.col("rating").isNotNull())
    return aggregate(
        valid_ratings,
        ["book_id"],
        {"ratings": F.count("*"), "mean_rating": F.avg("rating")},
    )


def _get_top_candidate(candidates: DataFrame, name_col: str) -> DataFrame:
    """Return exactly one row: the named candidate with the highest ``answer``, or nulls if none."""
    order_by = [F.round("answer", TIE_DECIMALS).desc(), name_col]
    top_candidate = get_top_k(
        candidates.filter(F.col(name_col).isNotNull()), order_by, 1
    )
    return top_candidate.agg(
        F.max(name_col).alias("winner"), F.max("answer").alias("answer")
    )
