import pytest

from shopstrata.days import ALL_DAYS, Days
from tests.support import june


def test_merges_dates_into_contiguous_ranges():
    date_ranges = Days.stretches(map(june, (5, 1, 2, 2, 7, 6)))
    assert date_ranges == [Days(june(1), june(2)), Days(june(5), june(7))]


def test_only_unbounded_range_contains_null_date():
    assert None in ALL_DAYS
    assert None not in Days(last=june(1))


def test_lookback_extends_start_unless_unbounded():
    assert Days.only(june(8)).reaching_back(7) == Days(june(1), june(8))
    assert Days(last=june(8)).reaching_back(7) == Days(last=june(8))


def test_rejects_reversed_range_and_unbounded_iteration():
    with pytest.raises(ValueError, match="is after"):
        Days(june(2), june(1))
    with pytest.raises(ValueError, match="are needed"):
        list(Days(first=june(1)))
