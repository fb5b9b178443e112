import pytest

from tabletree.jobs.documents import classify_table

# Known held-out counts of the document-quality tree (seed 42, Gini, 32 bins):
# scale -> (n_train, n_test, correct at depth 0, depth 1, depth 5).
EXPECTED = {
    "sf0.001": (66, 21, 16, 18, 17),
    "sf0.01": (281, 118, 103, 109, 108),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_document_quality_tree_counts(spark, data_root, scale, scratch):
    n_train, n_test, *correct = EXPECTED[scale]
    for depth, want in zip((0, 1, 5), correct):
        r = classify_table(spark, f"{data_root}/{scale}", depth=depth, work_dir=f"{scratch}/{depth}").collect()[0]
        assert (r.n_train, r.n_test, r.n_correct) == (n_train, n_test, want)
