"""Session settings that size hot-key chunks change the task layout only."""

import pytest

from authwatch.plans import detection
from authwatch.session import ARRIVAL_SPLIT_CONF, TIME_SPLIT_CONF


def _rows(df):
    def order(row):
        return tuple((v is None, "" if v is None else v) for v in row)

    return sorted((tuple(r) for r in df.collect()), key=order)


@pytest.fixture
def settings(spark):
    touched = []

    def put(name, value):
        touched.append(name)
        spark.conf.set(name, value)

    yield put
    for name in touched:
        spark.conf.unset(name)


@pytest.mark.parametrize("value", ["7", "20", "none"])
def test_time_chunks_keep_alerts(spark, data_root, settings, value):
    data_dir = f"{data_root}/odd"
    expected = _rows(detection.brute_force_alerts(spark, data_dir))
    settings(TIME_SPLIT_CONF, value)
    assert _rows(detection.brute_force_alerts(spark, data_dir)) == expected


@pytest.mark.parametrize("value", ["301", "none"])
def test_arrival_chunks_keep_alerts(spark, data_root, settings, value):
    data_dir = f"{data_root}/odd"
    expected = _rows(detection.arrival_order_alerts(spark, data_dir))
    settings(ARRIVAL_SPLIT_CONF, value)
    assert _rows(detection.arrival_order_alerts(spark, data_dir)) == expected


def test_chunk_length_must_be_positive(spark, data_root, settings):
    settings(TIME_SPLIT_CONF, "0")
    with pytest.raises(ValueError):
        detection.brute_force_alerts(spark, f"{data_root}/odd")
