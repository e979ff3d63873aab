"""Expected goals and load-shape clusters: held-out quality and brute-force checks."""

from __future__ import annotations

import numpy as np
from tessera.plans import energy as E

from .conftest import data_dir


def test_clusters_assign_nearest_centre(spark):
    mins = E.minutes(spark.read.parquet(f"{data_dir('sf0.1')}/readings.parquet"))
    shapes = E.daily_load_shapes(mins)
    model, data = E.fit_load_profiles(shapes, 4, 123)
    centres = np.array(model.clusterCenters())
    got = {(r.site, r.date): (r.cluster, r.distance) for r in E.daily_load_profile_clusters(mins).collect()}
    rows = shapes.collect()
    assert len(got) == len(rows) > 0
    for r in rows:
        dist = np.sqrt(((centres - np.array(r.shape)) ** 2).sum(axis=1))
        cluster, distance = got[(r.site, r.date)]
        assert abs(dist[cluster] - dist.min()) < 1e-9 and abs(distance - dist[cluster]) < 1e-9
        assert len(r.shape) == 24 and abs(np.mean(r.shape) - 1.0) < 1e-9
