"""Every query with reference SQL returns the same rows in Spark and DuckDB."""

import pytest

from blogsift import catalog
from blogsift.reference_sql import QUERY_SQL
from tests.compare import compare, duck

# Queries whose Spark side lives in the catalog; the others need staged inputs.
CATALOG_QUERIES = sorted(name for name in QUERY_SQL if hasattr(catalog, name))
# The dirtiest cases, repeated over the table copy with nulls and repeated keys.
ODD_QUERIES = [
    "assemble_documents",
    "hash_posts",
    "hash_messages",
    "tokenize_sentences",
    "train_posts_nb",
    "posts_nb_confusion",
    "classify_messages_nb",
    "current_verdicts",
    "orphan_registry_urls",
    "top_terms",
    "find_compound_nouns",
    "verdicts_before_labels",
    "find_spam_campaigns",
]


@pytest.fixture(scope="module")
def small_db(small):
    return duck(small)


@pytest.fixture(scope="module")
def odd_db(data_root):
    return duck(f"{data_root}/odd")


@pytest.mark.parametrize("name", CATALOG_QUERIES)
def test_matches_reference_sql(spark, small, small_db, name):
    extra, missing = compare(getattr(catalog, name)(spark, small), small_db, QUERY_SQL[name])
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_matches_reference_sql_on_dirty_tables(spark, data_root, odd_db, name):
    extra, missing = compare(getattr(catalog, name)(spark, f"{data_root}/odd"), odd_db, QUERY_SQL[name])
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
