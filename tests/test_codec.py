"""Wire formats: counter decoding, KPI and anomaly encoding, round trips."""

from __future__ import annotations

import json

import pytest
from cellpulse.plans import codec_queries, expected_sql
from tests.conftest import assert_same, duck


@pytest.mark.parametrize(
    "query,sql",
    [
        (codec_queries.decoded_counter_messages, "decoded_counter_messages"),
        (codec_queries.kpi_messages_decoded, "kpi_messages_decoded"),
    ],
)
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir), expected_sql(sql))
