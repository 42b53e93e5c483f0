"""Tests for shuffle cleanup in blocked matrix factorisation."""

from dataclasses import replace

import numpy as np
import pytest
from sluicebox.session import SHUFFLE_CLEANUP, enable_shuffle_cleanup
from sluicebox.sources.tables import RATINGS


def test_shuffle_cleanup_stays_enabled_until_outermost_context_exits(spark):
    with enable_shuffle_cleanup(spark):
        with enable_shuffle_cleanup(spark):
            pass
        assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
