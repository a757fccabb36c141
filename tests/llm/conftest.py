import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score predicted kept keep_id component_id digest fingerprint size quality copies key id n row
    length offset piece start ids position shard block in_target tokens label group _salt _part
""".split()


@pytest.fixture
def documents(table):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return lambda rows: table(rows, DOCUMENTS_SCHEMA).repartition(3)


@pytest.fixture
def odd_documents(documents):
    """Return ``EDGE_CASE_ROWS`` as a DataFrame with an extra column for each conflicting name."""
    return documents(EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )
