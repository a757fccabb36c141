import hashlib
import re
from collections import defaultdict

import pytest

from tallyworks.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    merge_digest_runs,
)
from tests.comparison import assert_rows, get_physical_plan
from tests.llm.made_up import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS

FINGERPRINTS_SCHEMA = "doc_id bigint, fingerprint binary"


def compute_reference_dedup_flags(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        keep_id = min((n for n in ids if n is not None), default=None)
        for n in ids:
            yield n, keep_id, len(ids), n == keep_id, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize(("fan_in", "rounds"), [(2, 4), (4, 2), (8, 2), (16, 1)])
def test_duplicate_groups_are_independent_of_fan_in(
    documents, shuffle_partitions, fan_in, rounds
):
    shuffle_partitions(11)
    rows = [
        (n * 37 % 600, "hot" if n % 3 == 0 else f"text {n % 250}") for n in range(600)
    ]
    flags = mark_exact_duplicates(documents(rows), fan_in)
    assert get_physical_plan(flags).count(") FlatMapGroupsInArrow") == rounds
    assert_rows(flags, compute_reference_dedup_flags(rows))


def test_normalization_only_collapses_ascii_whitespace(documents):
    texts = [
        "a b",
        "a  b",
        "a\tb",
        "a \r\n\x0b\x0c b",
        "A b",
        " a b",
        "\na b",
        "a b",
        "ab",
    ]
    deduped = drop_exact_duplicates(documents(enumerate(texts)))
    assert_rows(deduped.select("doc_id"), [(0,), (4,), (5,), (7,), (8,)])


def test_equal_digests_merge_only_if_secondary_hashes_match(table):
    # Simulate a hash collision with synthetic digests.
    rows = [(n, bytes(32) + bytes([n % 2]) + bytes(15)) for n in (5, 4, 3, 2)]
    assert_rows(
        merge_digest_runs(table(rows, FINGERPRINTS_SCHEMA)).drop("fingerprint"),
        [(2, 2), (3, 2)],
    )


def test_edge_case_rows(odd_documents, either_size):
    assert_rows(
        mark_exact_duplicates(odd_documents),
        compute_reference_dedup_flags(EDGE_CASE_ROWS),
    )
    deduped = drop_exact_duplicates(odd_documents)
    assert deduped.dtypes == odd_documents.dtypes
    assert_rows(
        deduped.select("doc_id", "text"),
        {r for r in EDGE_CASE_ROWS if r[0] not in (101, 103)},
    )


def test_duplicate_rows_do_not_cause_full_text_shuffle(table):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (3, "c"),
        (4, "d"),
        (None, "e"),
        (None, "e"),
    ]
    deduped = drop_exact_duplicates(table(rows, DOCUMENTS_SCHEMA))
    unique_plan, duplicate_plan = (
        get_physical_plan(deduped).split("\n\n")[0].split("+- HashAggregate", 1)
    )
    assert (
        "LeftAnti" in unique_plan
        and " Exchange" not in unique_plan
        and "LeftSemi" in duplicate_plan
    )
    assert_rows(deduped, set(rows) - {(2, "a")})


def test_empty_input_and_invalid_fan_in(documents):
    assert drop_exact_duplicates(documents([])).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        mark_exact_duplicates(documents([]), fan_in=3)
