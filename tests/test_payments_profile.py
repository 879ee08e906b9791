"""Payment profiling jobs against their SQL statements of the same result."""

import pytest

from tests.conftest import assert_same, duck
from tripwire.plans import payments_profile as P

CASES = [
    (P.payments_ingest, P.PAYMENTS_INGEST_SQL),
    (P.fraud_hour_ranking, P.FRAUD_HOUR_RANKING_SQL),
    (P.fraud_value_counts, P.FRAUD_VALUE_COUNTS_SQL),
    (P.fraud_class_balance, P.FRAUD_CLASS_BALANCE_SQL),
    (P.fraud_rate_by_dimension, P.FRAUD_RATE_BY_DIMENSION_SQL),
    (P.amount_box_stats, P.AMOUNT_BOX_STATS_SQL),
    (P.daily_volume, P.DAILY_VOLUME_SQL),
    (P.card_history, P.CARD_HISTORY_SQL),
    (P.card_feature_means, P.CARD_FEATURE_MEANS_SQL),
    (P.distinct_entity_counts, P.DISTINCT_ENTITY_COUNTS_SQL),
    (P.fraud_loss_by_currency, P.FRAUD_LOSS_BY_CURRENCY_SQL),
    (P.fraud_rate_by_card_age, P.FRAUD_RATE_BY_CARD_AGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root, sql))


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_odd_rows(spark, job, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    assert_same(job(spark, odd), duck(odd, sql))
