import pytest

from touchline.plans import analytics, history
from tests.helpers import rows_of


def test_sorted_reports_are_sorted(spark, sf001):
    wins = rows_of(analytics.team_wins_job(spark, sf001))
    assert [(r[1], r[2]) for r in wins] == sorted([(r[1], r[2]) for r in wins], reverse=True)
    sheets = rows_of(analytics.team_clean_sheets_job(spark, sf001))
    assert [r[1] for r in sheets] == sorted([r[1] for r in sheets], reverse=True)
    ages = [r[1] for r in rows_of(analytics.team_average_age_job(spark, sf001))]
    nulls = [a for a in ages if a is None]
    assert ages[:len(nulls)] == nulls
    assert ages[len(nulls):] == sorted(ages[len(nulls):], reverse=True)
    names = [r[0] for r in rows_of(analytics.top_transfers_job(spark, sf001))]
    present = [n for n in names if n is not None]
    assert names[:len(present)] == sorted(present)
