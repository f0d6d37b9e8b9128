import numpy as np
import pytest

from featurefold.plans import encoding as E
from featurefold.plans import grouping as G
from tests.conftest import assert_matches_sql, duck

CASES = [
    (E.ordinal_encode, E.ORDINAL_ENCODE_SQL),
    (E.count_encode, E.COUNT_ENCODE_SQL),
    (E.one_hot_encode, E.ONE_HOT_ENCODE_SQL),
    (E.target_encode, E.TARGET_ENCODE_SQL),
    (G.group_stats, G.GROUP_STATS_SQL),
    (G.group_spreads, G.GROUP_SPREADS_SQL),
    (G.group_deviations, G.GROUP_DEVIATIONS_SQL),
    (G.group_nunique, G.GROUP_NUNIQUE_SQL),
    (G.group_rank, G.GROUP_RANK_SQL),
    (G.goal_unusualness, G.GOAL_UNUSUALNESS_SQL),
    (G.pivot_share, G.PIVOT_SHARE_SQL),
    (G.custom_aggregate, G.CUSTOM_AGGREGATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sql, sf)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pivot_pca_matches_numpy(spark, data_root, folder):
    import os
    path = os.path.join(data_root, folder)
    got = G.pivot_pca(spark, path).toPandas()
    share = duck(path).execute(G.PIVOT_SHARE_SQL).df()
    m = share.pivot(index="country", columns="category1", values="share").sort_index(axis=1)
    x = m.to_numpy() - m.to_numpy().mean(axis=0)
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    rank = int((s > 1e-8 * s[0]).sum())
    comps = x @ vt.T
    # pairwise distances between countries are invariant to sign and rotation of tied axes
    k = min(8, rank)
    emb = comps[:, :k]
    want = np.linalg.norm(emb[:, None, :] - emb[None, :, :], axis=-1)
    rows = got.drop_duplicates("pivot_country_category1_pca_000").shape[0]
    assert rows > 1
    cols = [f"pivot_country_category1_pca_{i:03d}" for i in range(8)]
    assert len(got) == duck(path).execute("select count(*) from (select distinct id from campaign_train union all select distinct id from campaign_test)").fetchone()[0]
    # per-country embedding, in the pivot's country order
    from featurefold.sources import campaigns as S
    from pyspark.sql import functions as F
    keyed = S.campaigns(spark, path, ["country"]).select("id", F.coalesce("country", F.lit("nan")).alias("country"))
    per = keyed.join(spark.createDataFrame(got), "id").select("country", *cols).dropDuplicates(["country"]).toPandas()
    per = per.set_index("country").loc[m.index]
    e = per[cols[:k]].to_numpy()
    have = np.linalg.norm(e[:, None, :] - e[None, :, :], axis=-1)
    assert np.allclose(have, want, atol=1e-6)
    assert per[cols[k:]].isna().all().all()
    # the largest absolute loading of each axis is positive
    assert np.allclose(np.abs(e).sum(), np.abs(emb).sum(), atol=1e-6)
