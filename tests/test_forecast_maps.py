"""Month-keyed forecast maps: expanding rows and collecting them back is an exact round trip."""

import json
import math

import pytest

from almanac.plans import evaluation


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@pytest.mark.parametrize("which", ["small", "odd"])
def test_maps_give_back_the_same_month_values(spark, which, request):
    folder = request.getfixturevalue(which)
    rows = {}
    for r in evaluation.forecast_from_map(spark, folder).collect():
        rows.setdefault(r["fit_id"], {})[r["ts"].strftime("%Y-%m")] = r["yhat"]
    maps = {r["fit_id"]: r for r in evaluation.forecast_to_map(spark, folder).collect()}
    assert set(maps) == set(rows)
    for fit_id, r in maps.items():
        pairs = json.loads(r["forecast_json"])
        keys = list(pairs)
        assert keys == sorted(keys)
        assert r["n_points"] == len(keys)
        assert set(keys) == set(rows[fit_id])
        for k in keys:
            assert _same(pairs[k], rows[fit_id][k]), (fit_id, k)
