"""Suggestions, onset order and the quality of recommendations, built on rules and the friend graph."""

from __future__ import annotations

import re
import zlib

import pytest

from quarry.plans import baskets


def test_baskets_meet_only_rules_whose_antecedent_they_hold(spark, sf0001):
    plan = baskets.patient_condition_suggestions(spark, sf0001, min_support=25)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, \(antecedent#\d+ = antecedent#\d+\)", plan)
