"""Feature tables: ranges, shapes and fitted scalings."""

from __future__ import annotations

import math

import numpy as np
import pytest
from staylens.plans import profiling as pf


def test_profile_report_sections(spark, data_dir):
    df = pf.listings_profile_report(spark, data_dir).toPandas()
    assert {"overview", "missing", "outliers_before", "outliers_after", "group_means",
            "correlation", "price_spread"} <= set(df["section"])
    after = df[(df["section"] == "outliers_after")]["value"]
    assert (after == 0).all()
