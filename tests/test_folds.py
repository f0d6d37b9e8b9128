import pytest
from featurefold.plans import folds as P
from tests.conftest import assert_matches_sql

CASES = [
    (P.kfold, P.KFOLD_SQL),
    (P.stratified_kfold, P.STRATIFIED_KFOLD_SQL),
    (P.group_kfold, P.GROUP_KFOLD_SQL),
    (P.time_folds_expanding, P.TIME_FOLDS_EXPANDING_SQL),
    (P.time_folds_sliding, P.TIME_FOLDS_SLIDING_SQL),
    (P.fold_rows, P.FOLD_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sql, sf)
