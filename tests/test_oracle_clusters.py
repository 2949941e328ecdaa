"""Clustering and cluster-export queries match their reference SQL."""

from __future__ import annotations

import pytest

from hintlab.operators import clustering
from hintlab.plans import clusters as jobs
from hintlab.sources import clusters
from tests.oracle import assert_same_rows

CASES = [
    (jobs.match_subexpressions, clustering.MATCH_SUBEXPRESSIONS_SQL),
    (jobs.label_attempts, clustering.LABEL_ATTEMPTS_SQL),
    (jobs.build_clusters, clustering.BUILD_CLUSTERS_SQL),
    (jobs.label_distribution, clustering.LABEL_DISTRIBUTION_SQL),
    (jobs.student_label_profile, clustering.STUDENT_LABEL_PROFILE_SQL),
    (jobs.flatten_clusters, clusters.FLATTEN_CLUSTERS_SQL),
    (jobs.cluster_lookup, clusters.CLUSTER_LOOKUP_SQL),
    (jobs.list_clusters, clusters.LIST_CLUSTERS_SQL),
    (jobs.cluster_sizes, clusters.CLUSTER_SIZES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), sql, data_dir)
